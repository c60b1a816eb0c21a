"""Reports on revenue, customers, fulfilment and products."""
