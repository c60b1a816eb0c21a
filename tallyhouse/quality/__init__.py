"""Data quality checks for exports and the warehouse: mart validation, audits, reconciliations."""
