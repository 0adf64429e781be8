"""Where the test tables lie, and a DuckDB connection over them."""

import os

import duckdb

TABLES = (
    "invoice_lines", "landed_invoice_files", "campaign_assignments", "experiment_customers", "uplift_scores",
    "recommendation_requests", "recommendation_events",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
