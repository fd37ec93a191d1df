"""Column expressions for text and timestamps. All use Spark SQL built-ins and are time zone independent."""
