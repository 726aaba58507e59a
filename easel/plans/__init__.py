"""The art warehouse configuration, its bulk build, marts and reports."""
