"""Reports on sales, orders, customers and inspections. They include exactly the same rows as the warehouse loads."""
