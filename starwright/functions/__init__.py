"""Column expressions for the warehouse's date, text and numeric business rules. All run inside the JVM."""
