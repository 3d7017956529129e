"""User-facing queries and jobs.  Each public function takes the session and
the lake folder holding the raw tables (``<table>.parquet``) and returns a
DataFrame."""
