"""Predefined queries over an export, each taking a SparkSession and the export directory.

They apply operators and jobs to the exported tables and return monetary values as doubles. Jobs
that write data run on a new warehouse in the shared scratch folder, never on the export itself.
Each `*_sql` module holds the DuckDB SQL equivalent of its sibling module, as a reference for tests.
"""
