"""marketlens: batch and streaming analytics for retail, workforce, school and web-traffic data.

Raw source files (delimited text, CSV with header, a whitespace-separated
visit log, or Parquet copies of them with every field as text) are read
into DataFrames; each question is a lazy DataFrame plan built from Spark's
built-in operators. See the README for the list of jobs.
"""

__version__ = "0.1.0"
