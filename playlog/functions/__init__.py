"""Column expressions that are independent of the session and system time zones."""
