"""Landed API responses: pages of case results as fetched, one row per fetch.

A landing table holds ``url, body, fetch_seq, page_no, jurisdiction,
fetched_at``. Rows equal in ``fetch_seq`` are copies of one landing; a url can
be landed several times and the earliest landing (lowest ``fetch_seq``) is the
one kept. Bodies are JSON pages ``{count, next, previous, results: [case...]}``.

Bodies are decoded once with ``from_json`` against a declared schema that
holds only the fields the analytics read; Spark's parser skips the rest. Only
pages that do not fit the schema are parsed again, result by result, so one
odd result never costs its page and the common case costs a single parse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANDING_COLUMNS = ["url", "body", "fetch_seq", "page_no", "jurisdiction", "fetched_at"]
LANDING_META = ["url", "fetch_seq", "page_no", "jurisdiction", "fetched_at"]

# Fields of a case result the engine reads; everything else in a page is skipped.
CASE_SCHEMA = (
    "struct<id: bigint, name: string, name_abbreviation: string, decision_date: string, "
    "court: struct<name: string, name_abbreviation: string>, citations: array<struct<cite: string>>, "
    "casebody: struct<data: struct<opinions: array<struct<text: string>>>>>"
)
# ``next`` stays a variant, so that a string is told from a number.
PAGE_SCHEMA = f"struct<next: variant, results: array<{CASE_SCHEMA}>>"
# The same page with its results left as JSON text.
LOOSE_PAGE_SCHEMA = "struct<next: variant, results: array<string>>"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

FLAT_COLUMNS = [
    "fetch_seq", "result_pos", "jurisdiction", "source_id", "case_name",
    "case_name_abbr", "decision_date", "court_abbr", "case_body",
]

# Default split between stored and newly landed responses.
DEFAULT_CUTOFF = dt.datetime(2018, 11, 15, tzinfo=dt.timezone.utc)
DEFAULT_JURISDICTION = "us"
DEFAULT_DATE_MIN = "2016-01-01"


def _ts(value) -> Column:
    """A timestamp literal; naive datetimes are taken as UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value)
    return F.lit(value).cast("timestamp")


def cutoff_literal(value) -> Column:
    """Public form of the cutoff conversion used by merges and appends."""
    return _ts(value)


def first_per_url(rows: DataFrame, priority: list[Column] | None = None) -> DataFrame:
    """One row per url: the lowest (priority..., fetch_seq); copies collapse.

    A row_number filter of 1 lets Spark keep only the best row per url in each
    map task before the shuffle (window group limit), so repeated landings and
    copies shrink before they move.
    """
    order = list(priority or []) + [F.col("fetch_seq").asc()]
    w = Window.partitionBy("url").orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_responses(responses: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Merge landings fetched at or after ``cutoff`` into those fetched before it.

    Every url keeps its earliest stored landing; urls first seen in the batch
    keep their earliest batch landing. A stored response is never replaced.
    """
    in_batch = (F.col("fetched_at") >= _ts(cutoff)).cast("int")
    return first_per_url(responses.select(*LANDING_COLUMNS), [in_batch.asc()])


# Largest number of landings shipped to every task for the copy and loser
# filters; beyond it the kept landings are chosen with a shuffle join instead.
FILTER_MAX_IDS = 2_000_000


def _with_address(responses: DataFrame) -> DataFrame | None:
    """``responses`` with the place of each row in its file, or None if the source has no such places."""
    try:
        return responses.select(
            *LANDING_COLUMNS, F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
        )
    except AnalysisException as error:
        if error.getCondition() not in ("UNRESOLVED_COLUMN.WITH_SUGGESTION", "FIELD_NOT_FOUND"):
            raise
        return None


def kept_responses(
    responses: DataFrame, jurisdiction: str | None = None, max_ids: int = FILTER_MAX_IDS
) -> DataFrame:
    """The earliest landing of every url (a merge with every row already stored).

    Decisions are made on narrow columns: *losers* are landings beaten by an
    earlier landing of their url, *copies* are further rows of a landing that
    was written more than once, known by their place in their file. Both sets
    are small next to the table (re-fetches and double writes), so when their
    measured sizes allow, both are dropped by broadcast anti-joins: bodies are
    read once and stay where they were read. Otherwise, and for rows that do
    not come from Parquet files, the same choice is made with a shuffle, which
    moves each kept body once. Landings without a url are never beaten.
    """

    def scoped(rows: DataFrame) -> DataFrame:
        return rows if jurisdiction is None else rows.where(F.col("jurisdiction") == F.lit(jurisdiction))

    # First landing per url by a partial aggregate (a url landed very often is
    # combined inside each task), joined back on url to find beaten landings.
    firsts = responses.groupBy("url").agg(F.min("fetch_seq").alias("_first"))
    meta = scoped(responses.select("url", "fetch_seq", "jurisdiction"))
    losers = meta.join(firsts, "url").where(F.col("fetch_seq") > F.col("_first")).select("fetch_seq").distinct()
    placed = _with_address(responses)
    if placed is not None:
        rows = scoped(placed)
        place = F.struct("_file", "_row")
        written = rows.groupBy("fetch_seq").agg(F.min(place).alias("_kept"), F.count(F.lit(1)).alias("_n"))
        copies = (
            rows.select("fetch_seq", "_file", "_row")
            .join(written.where("_n > 1"), "fetch_seq")
            .where(place != F.col("_kept"))
            .select("fetch_seq", "_file", "_row")
        )
        sets = losers.select(F.lit("losers").alias("set")).unionByName(copies.select(F.lit("copies").alias("set")))
        if all(n <= max_ids for _, n in sets.groupBy("set").count().collect()):
            alive = rows.join(F.broadcast(losers), "fetch_seq", "left_anti")
            return alive.join(F.broadcast(copies), ["fetch_seq", "_file", "_row"], "left_anti").select(*LANDING_COLUMNS)
    joined = scoped(responses.select(*LANDING_COLUMNS)).join(losers, "fetch_seq", "left_anti")
    return joined.dropDuplicates(["fetch_seq"]).select(*LANDING_COLUMNS)


def append_new_urls(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose url is not stored yet, one (earliest) per url.

    Only the url column of the stored table is read, so stored bodies never move.
    """
    known = stored.select(F.col("url").alias("_known")).distinct()
    fresh = batch.select(*LANDING_COLUMNS).join(known, F.col("url").eqNullSafe(F.col("_known")), "left_anti")
    return first_per_url(fresh)


def first_pages(responses: DataFrame, n: int = 25) -> DataFrame:
    """Kept landings whose position in their crawl is below ``n``; bodies untouched."""
    kept = first_per_url(responses.select(*LANDING_META))
    return kept.where(F.col("page_no") < F.lit(n)).select(*LANDING_META)


def _closed(body: Column) -> Column:
    """False when an object or array body does not end with its closing bracket.

    Spark's JSON reader stops after the first complete value, so text after a
    page would otherwise pass unnoticed. JSON whitespace is trimmed first.
    """
    trimmed = F.trim(body, F.lit(" \t\r\n"))
    return (
        F.when(trimmed.startswith("{"), trimmed.endswith("}"))
        .when(trimmed.startswith("["), trimmed.endswith("]"))
        .otherwise(F.lit(True))
    )


def _is_one_json_value(body: Column) -> Column:
    """True when ``body`` is exactly one valid JSON value.

    Spark's JSON reader stops after the first value, so the body is read inside
    an array and inside an object: text after it breaks one or the other.
    """
    in_array = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", _JSON_OPTIONS)
    in_object = F.from_json(F.concat(F.lit('{"a":'), body, F.lit("}")), "map<string,string>", _JSON_OPTIONS)
    return F.coalesce((F.size(in_array) == 1) & (F.size(in_object) == 1), F.lit(False))


def decode(responses: DataFrame) -> DataFrame:
    """Attach the typed page (``page``) and a rejection ``reason`` to each landing.

    reason is null for a usable page, else 'null_body', 'not_json' (not one
    complete valid JSON value) or 'no_results' (valid JSON without a
    ``results`` array). A result that does not fit the schema keeps its place
    with the fields that do. Pages are read inside an array, which text after
    the page breaks; the further checks run only on pages this parse could not
    take.
    """
    body = F.col("body")
    typed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{PAGE_SCHEMA}>", _JSON_OPTIONS)
    parsed = responses.withColumn("_pages", typed)
    clean = F.coalesce((F.size("_pages") == 1) & F.get("_pages", F.lit(0))["results"].isNotNull(), F.lit(False))
    clean &= _closed(body)
    loose = F.from_json(body, LOOSE_PAGE_SCHEMA, _JSON_OPTIONS)
    rebuilt = F.struct(
        loose["next"].alias("next"),
        F.transform(loose["results"], lambda r: F.from_json(r, CASE_SCHEMA, _JSON_OPTIONS)).alias("results"),
    )
    reason = (
        F.when(body.isNull(), F.lit("null_body"))
        .when(F.col("_clean"), F.lit(None).cast("string"))
        .when(~_is_one_json_value(body), F.lit("not_json"))
        .when(F.col("page.results").isNull(), F.lit("no_results"))
    )
    return (
        parsed.withColumn("_clean", clean)
        .withColumn("page", F.when(F.col("_clean"), F.get("_pages", F.lit(0))).otherwise(rebuilt))
        .withColumn("reason", reason)
        .drop("_pages", "_clean")
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Every landing (copies included) whose body is not a page of case results."""
    return (
        decode(responses.select(*LANDING_COLUMNS))
        .where(F.col("reason").isNotNull())
        .select(*LANDING_META, "reason")
    )


def opinion_text(opinions: Column) -> Column:
    """Opinion texts joined in order with no separator; [] gives ''.

    Null opinions, and a null text in one of them, give null: part of a text is
    never taken for the whole.
    """
    texts = F.transform(opinions, lambda o: o["text"])
    return F.when(F.forall(texts, lambda t: t.isNotNull()), F.array_join(texts, ""))


def _case_fields(case: Column) -> list[Column]:
    return [
        case["id"].alias("source_id"),
        case["name"].alias("case_name"),
        case["name_abbreviation"].alias("case_name_abbr"),
        case["decision_date"].alias("decision_date"),
        case["court"]["name_abbreviation"].alias("court_abbr"),
        opinion_text(case["casebody"]["data"]["opinions"]).alias("case_body"),
    ]


def decoded_pages(responses: DataFrame, jurisdiction: str | None = None) -> DataFrame:
    """Kept landings whose body decodes, with the typed page attached."""
    return decode(kept_responses(responses, jurisdiction)).where(F.col("reason").isNull())


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each decoded page's results, in array order."""
    exploded = pages.select(
        "fetch_seq", "jurisdiction", F.posexplode("page.results").alias("result_pos", "case")
    )
    return exploded.select(
        "fetch_seq",
        F.col("result_pos").cast("int").alias("result_pos"),
        "jurisdiction",
        *_case_fields(F.col("case")),
    )


def flatten_cases(responses: DataFrame) -> DataFrame:
    """Case rows of the kept, decodable pages (repeated cases give repeated rows)."""
    return flatten_pages(decoded_pages(responses))


def in_window(jurisdiction_col: Column, date_col: Column, jurisdiction: str, date_min: str) -> Column:
    """The corpus window: one jurisdiction, decision dates from ``date_min`` as text."""
    return (
        (jurisdiction_col == F.lit(jurisdiction))
        & date_col.isNotNull()
        & (date_col >= F.lit(date_min))
    )


def corpus_window(
    flat: DataFrame, jurisdiction: str = DEFAULT_JURISDICTION, date_min: str = DEFAULT_DATE_MIN
) -> DataFrame:
    """Flattened cases of one jurisdiction decided on or after ``date_min``.

    Dates compare as text by code point, so '2016' and '2016-01' fall before
    '2016-01-01'. Both conditions are plain column filters, so the jurisdiction
    test applies before any body is decoded when the input is a landing table.
    """
    return flat.where(in_window(F.col("jurisdiction"), F.col("decision_date"), jurisdiction, date_min))


def windowed_pages(
    responses: DataFrame, jurisdiction: str = DEFAULT_JURISDICTION, date_min: str = DEFAULT_DATE_MIN
) -> DataFrame:
    """Decoded kept pages of one jurisdiction with only their in-window results.

    ``cases`` holds ``(result_pos, case)`` pairs that pass the window, in array
    order, so a case's rank inside its page is its index here and the page's
    count is the array size; no shuffle is needed to number cases.
    """
    return window_results(decoded_pages(responses, jurisdiction), F.col("page.results"), date_min)


def window_results(pages: DataFrame, results: Column, date_min: str, *keep: str) -> DataFrame:
    """``pages`` with those of their ``results`` decided on or after ``date_min``, see :func:`windowed_pages`."""
    indexed = F.transform(results, lambda c, i: F.struct(i.alias("result_pos"), c.alias("case")))
    kept = F.filter(
        indexed,
        lambda p: p["case"]["decision_date"].isNotNull()
        & (p["case"]["decision_date"] >= F.lit(date_min)),
    )
    return pages.select("fetch_seq", "jurisdiction", *keep, kept.alias("cases")).withColumn(
        "n_cases", F.size("cases").cast("long")
    )
