"""Writers: report text files, result tables, month-partitioned tables and merges."""
