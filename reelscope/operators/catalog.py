"""Catalog cleaning: title and year split, genre lists, genre rows and flags."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions import labels, titles
from reelscope.functions.folding import folded


def split_title_year(movies: DataFrame, col: str = "title") -> DataFrame:
    """Strict split: ``title`` and ``year`` are '' unless the title ends in '(YYYY)'."""
    return movies.withColumns({
        "year": titles.strict_year(F.col(col)),
        col: titles.strict_name(F.col(col)),
    })


def clean_titles(movies: DataFrame, col: str = "title") -> DataFrame:
    """Lenient title with fallback to the original, and the strict year."""
    return movies.withColumns({
        "year": titles.strict_year(F.col(col)),
        col: titles.clean_title(F.col(col)),
    })


def genre_lists(movies: DataFrame, col: str = "genres", out: str = "genre") -> DataFrame:
    """Replace the pipe-separated string by an array of labels."""
    result = movies.withColumn(out, labels.split_labels(F.col(col)))
    return result.drop(col) if out != col else result


def explode_genres(df: DataFrame, col: str = "genres", out: str = "genre") -> DataFrame:
    """One row per label token; a NULL genre string gives no row."""
    return df.withColumn(out, F.explode(labels.split_labels(F.col(col))))


def distinct_genres(movies: DataFrame, col: str = "genres") -> DataFrame:
    """The vocabulary of genre labels used anywhere in the catalog."""
    return explode_genres(movies.select(col), col).select("genre").distinct()


def flag_column_names(vocabulary: list[str], taken: list[str]) -> dict[str, str]:
    """Column name for each label, unique under Spark's case-insensitive names.

    A label is its own column name unless that name is empty or already used
    (by another column such as ``year``, or by a label differing only in
    case); then it is suffixed with ' #2', ' #3', ... until it is free.
    """
    used = {c.lower() for c in taken}
    names: dict[str, str] = {}
    for label in vocabulary:
        name, n = (label if label else "#"), 1
        while name.lower() in used:
            n += 1
            name = f"{label} #{n}"
        used.add(name.lower())
        names[label] = name
    return names


def genre_flags(df: DataFrame, vocabulary: list[str], col: str = "genre",
                exclude: tuple[str, ...] = (labels.NO_GENRES_LABEL,)) -> DataFrame:
    """One boolean column per label, in sorted label order, replacing the array.

    A NULL array gives NULL flags.  Excluded labels get no column; labels
    whose name would clash with another column are renamed as in
    ``flag_column_names``.  The vocabulary fixes the schema.
    """
    wanted = sorted({v for v in vocabulary if v is not None and v not in exclude})
    kept = [c for c in df.columns if c != col]
    names = flag_column_names(wanted, kept)
    flags = [F.array_contains(F.col(col), F.lit(label)).alias(names[label]) for label in wanted]
    return df.select(*[F.col(c) for c in kept], *flags)


def genre_vocabulary(movies: DataFrame, col: str = "genres") -> list[str]:
    """The distinct labels of the catalog, which become column names."""
    return sorted(r["genre"] for r in distinct_genres(movies, col).collect())


def stamp_run_time(df: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Add ``run_year``, ``run_month``, ``run_day`` and ``run_hour`` in UTC.

    ``as_of`` defaults to the moment of this call, so every row and every
    later action on the result carries the job's start.
    """
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    utc = F.lit(as_of).cast("timestamp_ntz")
    return df.withColumns({
        "run_year": F.year(utc),
        "run_month": F.month(utc),
        "run_day": F.dayofmonth(utc),
        "run_hour": F.hour(utc),
    })


def film_ids(movies: DataFrame) -> DataFrame:
    """``movieId, film_id``: the smallest id among the catalog's entries for the same film.

    Entries are the same film if they agree in strict release year and in name,
    whatever its spelling and whether its article stands first or last
    ('Harbor, The').  Entries without a year or a name are films of their own.
    """
    split = split_title_year(movies.select("movieId", "title")).select("movieId", F.coalesce("title", F.lit("")).alias("title"), "year")
    named = split.withColumn("name", F.regexp_replace(folded(F.col("title")), r"^(.*), (the|an?)$", "$2 $1")).where("year <> '' and name <> ''")
    films = named.groupBy("name", "year").agg(F.min("movieId").alias("film_id"), F.count("*").alias("entries")).where("entries > 1")
    merged = named.join(films, ["name", "year"]).select("movieId", "film_id")
    return movies.select("movieId").join(merged, "movieId", "left").select("movieId", F.coalesce("film_id", "movieId").alias("film_id"))


def with_film_ids(rows: DataFrame, films: DataFrame) -> DataFrame:
    """``rows`` with the film's id as ``movieId``; rows of unknown movies stay as they are."""
    changed = films.where("film_id <> movieId")
    return (rows.join(changed, "movieId", "left").withColumn("movieId", F.coalesce("film_id", "movieId")).select(*rows.columns))
