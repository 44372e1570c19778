"""CSV ingestion, data validation and drift detection queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyreel.analytics.drift import drift_report
from tallyreel.maintenance.validation import ValidationStore
from tallyreel.plans.sql_views import FEED_CTE, HISTORY_CTE
from tallyreel.sources.csv_files import MOVIES_CSV, RATINGS_CSV, write_typed
from tallyreel.sources.inputs import fingerprint
from tallyreel.sources.scratch import resolve_work_dir
from tallyreel.sources.tables import read_table, read_tables, table_path


def _csv_values_sql(table: str, headers: Sequence[str]) -> str:
    """Build CTEs that parse the CSV lines in ``table`` into an unquoted text column per header."""
    field_pattern = '("(?:[^"]|"")*"|[^",]*),'
    columns = ", ".join(
        f"fields[list_position(names, '{name}')] AS \"{name}\"" for name in headers
    )
    return f"""
WITH ended AS (
    SELECT file_id, line_no, if(line_no = 1, ltrim(line_text, chr(65279)), line_text) || ',' AS text
    FROM {table} WHERE trim(line_text, ' ') <> ''),
split AS (
    SELECT file_id, line_no,
           CASE WHEN regexp_full_match(text, '(?:{field_pattern})+') THEN
               [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(text, '{field_pattern}', 1)] END AS fields
    FROM ended),
headers AS (
    SELECT file_id, [lower(trim(f, ' ' || chr(65279))) FOR f IN fields] AS names
    FROM split WHERE line_no = 1),
records AS (
    SELECT file_id, line_no, {columns}
    FROM split LEFT JOIN headers USING (file_id) WHERE line_no > 1)"""


def _integer_sql(column: str) -> str:
    is_integer = f"regexp_full_match(\"{column}\", ' *[+-]?[0-9]+ *')"
    return f'CASE WHEN {is_integer} THEN try_cast("{column}" AS BIGINT) END'


def ratings_csv_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load raw CSV lines into the typed ``ratings`` table, setting malformed values to null."""
    lines = read_table(spark, data_dir, "rating_lines")
    return write_typed(
        lines, RATINGS_CSV, f"{resolve_work_dir(spark, work_dir)}/ratings.parquet"
    )


RATINGS_CSV_LOAD_SQL = f"""
{_csv_values_sql("rating_lines", ["userid", "movieid", "rating", "timestamp"])}
SELECT file_id, line_no, {_integer_sql("userid")} AS user_id, {_integer_sql("movieid")} AS movie_id,
       CASE WHEN regexp_full_match(
                     rating, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(rating AS DOUBLE)) THEN try_cast(rating AS DOUBLE) END AS rating,
       {_integer_sql("timestamp")} AS ts
FROM records
"""


def movies_csv_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load raw CSV lines into the typed ``movies`` table, preserving embedded commas and quotes."""
    lines = read_table(spark, data_dir, "movie_lines")
    return write_typed(
        lines, MOVIES_CSV, f"{resolve_work_dir(spark, work_dir)}/movies.parquet"
    )


MOVIES_CSV_LOAD_SQL = f"""
{_csv_values_sql("movie_lines", ["movieid", "title", "genres"])}
SELECT file_id, line_no, {_integer_sql("movieid")} AS movie_id, nullif(title, '') AS title,
       nullif(genres, '') AS genres
FROM records
"""


def ratings_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write ``clean``, ``quarantine`` and ``report``, and return each row's validation status."""
    store = ValidationStore(spark, resolve_work_dir(spark, work_dir))
    inputs = ("ratings", "movies")
    run_id = "-".join(fingerprint(spark, table_path(data_dir, name)) for name in inputs)
    store.run(run_id, *read_tables(spark, data_dir, *inputs))
    return store.all_rows(run_id)


RATINGS_VALIDATION_SQL = """
SELECT *, CASE
    WHEN user_id IS NULL THEN 'missing_user'
    WHEN movie_id IS NULL THEN 'missing_movie'
    WHEN rating IS NULL OR rating NOT IN (SELECT i / 2 FROM range(1, 11) t(i)) THEN 'bad_rating'
    WHEN ts IS NULL OR ts NOT BETWEEN -62135596800 AND 253402300799 THEN 'bad_time'
    WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
    WHEN row_number() OVER (PARTITION BY user_id, movie_id, rating, ts) > 1 THEN 'repeat'
    ELSE 'ok' END AS status
FROM ratings
"""


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed batch with all prior data for invalid rows, new IDs and rating drift."""
    return drift_report(*read_tables(spark, data_dir, "ratings", "rating_feed"))


FEED_DRIFT_REPORT_SQL = f"""
WITH {HISTORY_CTE}, {FEED_CTE},
loaded AS (
    SELECT *, (user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL)::INT AS broken
    FROM (FROM history UNION ALL BY NAME FROM feed)),
sides AS (
    SELECT batch, batch_no IS NOT DISTINCT FROM batch AS own, user_id, movie_id, rating, broken
    FROM (SELECT DISTINCT batch_no AS batch FROM feed)
    JOIN loaded ON batch_no IS NULL OR batch_no <= batch),
judged AS (
    SELECT *, bool_and(own) OVER (PARTITION BY batch, user_id) AS new_user,
           bool_and(own) OVER movie AS new_movie,
           avg(rating) FILTER (NOT own) OVER movie AS past_mean,
           count(rating) FILTER (own) OVER up_to / nullif(count(rating) FILTER (own) OVER whole, 0)
           - count(rating) FILTER (NOT own) OVER up_to
             / nullif(count(rating) FILTER (NOT own) OVER whole, 0) AS gap
    FROM sides
    WINDOW movie AS (PARTITION BY batch, movie_id), whole AS (PARTITION BY batch),
           up_to AS (PARTITION BY batch ORDER BY rating))
SELECT batch AS batch_no, count(*) FILTER (own) AS n_rows,
       avg(broken) FILTER (own) AS broken_share, avg(broken) FILTER (NOT own) AS past_broken_share,
       count(DISTINCT user_id) FILTER (new_user) AS new_users,
       count(DISTINCT movie_id) FILTER (new_movie) AS new_movies,
       max(abs(gap)) AS score_distance,
       avg(rating - past_mean) FILTER (own AND movie_id IS NOT NULL) AS mean_offset
FROM judged GROUP BY batch
"""
