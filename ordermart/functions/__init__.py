"""Column expressions for dates, timestamps, amounts and strings.

Arguments are column names or SQL expressions. Only built-in Spark functions are used, and no result depends
on the session time zone or ANSI mode.
"""
