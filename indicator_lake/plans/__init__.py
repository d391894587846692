"""Jobs and reports over landed tables.

Each public function here takes a SparkSession and the folder of landed
source tables (``<table>.parquet``), runs one job or report and returns its
result as a DataFrame. Jobs that write a lake take an optional ``lake_root``;
without one they use a fresh folder under the session's checkpoint folder.
"""
