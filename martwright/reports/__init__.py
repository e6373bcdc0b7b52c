"""Analytical reports on sales trends, customers and products."""
