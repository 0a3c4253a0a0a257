"""Record layouts of the raw inputs and their typed forms.

Each parse function returns a Parsed outcome: the typed table and the
quarantine of lines that do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.parse import day_month_year_date, to_bigint, unix_seconds_to_timestamp
from recordflow.operators.ingest import Field, Parsed, ingest_delimited

# Header line of the rating drops.
RATING_HEADER = "user_id\titem_id\trating\ttimestamp"
# Header line of the customer files.
CUSTOMER_HEADER = "Id,Name,LastName,City"
# Header line written above selected customers.
CUSTOMER_DISPLAY_HEADER = "Id, Name, LastName, City"
# Header line of the session log.
SESSION_HEADER = "SessionId,UserId,UserName,VideoId,Duration,StartTime,Sex"
# Column names of the stored session table, in order.
STORED_SESSION_COLUMNS = ["SessionId", "UserId", "UserName", "VideoId", "Duration", "StartedTime", "Sex"]
STORED_SESSION_SCHEMA = (
    "SessionId string, UserId string, UserName string, VideoId string, "
    "Duration int, StartedTime string, Sex string"
)
# Catalog genre flags, in field order (fields 6 to 24 of a catalog line).
GENRES = [
    "unknown", "action", "adventure", "animation", "children", "comedy", "crime",
    "documentary", "drama", "fantasy", "noir", "horror", "musical", "mystery",
    "romance", "sci-fi", "thriller", "war", "western",
]


def _unix_seconds(raw: Column) -> Column:
    return unix_seconds_to_timestamp(to_bigint(raw))


def _blank_date(raw: Column) -> Column:
    return raw.rlike(r"^ *\z")


def _release_date(raw: Column) -> Column:
    return F.when(~raw.rlike(r"^ *\z"), day_month_year_date(raw))


def parse_ratings(feed: DataFrame) -> Parsed:
    """Rating drops: 'user_id TAB movie_id TAB rating [TAB unix_seconds …]'.

    user_id and movie_id are 64-bit, rating 32-bit and not range-checked;
    rated_at is the optional fourth field as Unix seconds (null when absent
    or not an integer). source_file and arrived_at are kept.
    """
    layout = [
        Field("user_id", 1, "bigint"),
        Field("movie_id", 2, "bigint"),
        Field("rating", 3, "int"),
        Field("rated_at", 4, _unix_seconds, required=False),
    ]
    return ingest_delimited(feed, "\t", layout, 3, header=RATING_HEADER, keep=["source_file", "arrived_at"])


def parse_catalog(lines: DataFrame) -> Parsed:
    """Catalog lines: 'movie_id|title|release_date|…'; later fields ignored.

    The release date is null when blank, else must be 'd-MMM-yyyy'.
    """
    layout = [
        Field("movie_id", 1, "bigint"),
        Field("movie_title", 2),
        Field("release_date", 3, _release_date, allow_null=_blank_date),
    ]
    return ingest_delimited(lines, "|", layout, 3)


def parse_catalog_genres(lines: DataFrame) -> DataFrame:
    """(movie_id, genre) for every genre flag set to '1' on a valid catalog line.

    Only lines with all 24 fields carry flags.
    """
    parsed = parse_catalog(lines)
    arr = F.split(F.regexp_replace("value", "\r\\z", ""), r"\|", -1)
    flagged = parsed.checked.where(F.col("status") == "valid").select(
        "movie_id",
        F.when(F.size(arr) >= 24, F.slice(arr, 6, 19)).alias("flags"),
    )
    genre_names = F.array(*[F.lit(g) for g in GENRES])
    pairs = F.arrays_zip(genre_names.alias("genre"), F.col("flags").alias("flag"))
    return (
        flagged.where(F.col("flags").isNotNull())
        .select("movie_id", F.explode(pairs).alias("g"))
        .where(F.col("g.flag") == "1")
        .select("movie_id", F.col("g.genre").alias("genre"))
    )


def parse_customers(lines: DataFrame) -> Parsed:
    """Customer files: 'Id,Name,LastName,City'; header lines dropped by value."""
    layout = [
        Field("id", 1, "bigint"),
        Field("name", 2),
        Field("last_name", 3),
        Field("city", 4),
    ]
    keep = ["source_file"] if "source_file" in lines.columns else []
    return ingest_delimited(lines, ",", layout, 4, header=CUSTOMER_HEADER, keep=keep, drops_header=True)


def parse_order_fields(lines: DataFrame) -> Parsed:
    """Order lines as raw text: user_id, f1, f2, amount; at least 4 fields."""
    layout = [Field("user_id", 1), Field("f1", 2), Field("f2", 3), Field("amount", 4)]
    return ingest_delimited(lines, ",", layout, 4)


def parse_order_amounts(lines: DataFrame) -> Parsed:
    """Order lines with a 32-bit integer amount; customer_id stays raw text."""
    layout = [Field("customer_id", 1), Field("amount", 4, "int")]
    return ingest_delimited(lines, ",", layout, 4)


def parse_users(lines: DataFrame) -> Parsed:
    """User lines: 'user_id,name' as raw text; the name may be empty."""
    return ingest_delimited(lines, ",", [Field("user_id", 1), Field("name", 2)], 2)


def parse_returns(lines: DataFrame) -> Parsed:
    """Return lines: 'customer_id,name'; the key is field 1 as raw text."""
    return ingest_delimited(lines, ",", [Field("customer_id", 1), Field("name", 2)], 2)


def parse_session_text(lines: DataFrame) -> Parsed:
    """Session log as seven raw text fields; header lines are not removed."""
    names = ["sid", "uid", "u_name", "vid", "duration", "start_time", "sex"]
    layout = [Field(n, i + 1) for i, n in enumerate(names)]
    keep = ["source_file"] if "source_file" in lines.columns else []
    return ingest_delimited(lines, ",", layout, 7, keep=keep)


def parse_sessions(lines: DataFrame) -> Parsed:
    """Session log to the stored schema: only Duration becomes a 32-bit number."""
    layout = [
        Field(name, i + 1, "int" if name == "Duration" else "string")
        for i, name in enumerate(STORED_SESSION_COLUMNS)
    ]
    keep = ["source_file"] if "source_file" in lines.columns else []
    return ingest_delimited(lines, ",", layout, 7, header=SESSION_HEADER, keep=keep, drops_header=True)
