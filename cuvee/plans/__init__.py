"""Complete jobs and reports.  Each public job takes ``(spark, tables_dir)``, reads the
tables it needs from that folder and returns its result as a DataFrame."""
