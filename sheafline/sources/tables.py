"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from sheafline.sources.storage import is_folder

_FARM_INPUTS_SCHEMA = (
    "area double, annual_rainfall double, fertilizer double, pesticide double"
)

SCHEMAS = {
    "crop_records": (
        "record_id bigint, crop string, crop_year int, season string, state string, "
        f"{_FARM_INPUTS_SCHEMA}, crop_yield double, production bigint, reported_at timestamp"
    ),
    "crop_csv_lines": "line_id bigint, file_id bigint, line_no int, line_text string",
    "farm_requests": (
        "request_id bigint, received_at timestamp, kind string, "
        f"crop string, state string, season string, crop_year int, {_FARM_INPUTS_SCHEMA}"
    ),
    "batch_requests": "batch_id bigint, received_at timestamp, body string",
    "portfolio_plots": (
        "plot_id bigint, portfolio_id bigint, "
        f"crop string, state string, season string, {_FARM_INPUTS_SCHEMA}"
    ),
    "record_searches": (
        "search_id bigint, search_text string, row_filter string, page_no int, page_size int"
    ),
    "dashboard_filters": (
        "filter_id bigint, crop string, state string, season string, min_area double, "
        "max_area double, min_rainfall double, max_rainfall double, search_text string"
    ),
    "route_edges": "src_node bigint, dst_node bigint, weight double",
    "route_requests": "route_id bigint, start_node bigint, goal_node bigint",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which is either a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # By default, Spark silently skips new files that are over a week older than the newest one.
    options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    path = get_table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    # The file source only accepts folders and glob patterns, so match a single file with a glob.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
