"""Column expressions: field formats, CSV parsing, money, time and text helpers."""
