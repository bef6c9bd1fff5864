"""The song table: one row per song, whatever ways its title and artist were spelled."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playmetrics.sinks.tables import write_version
from playmetrics.sources.json_plays import json_plays

WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")  # Python also takes four separator codes for white space; Unicode doesn't


def likeness(text: str | None) -> str | None:
    """The form that alike spellings share: single spaces, none at the ends, and what
    Unicode's canonical caseless matching compares ("ß" equals "SS", accents count)."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
    return WHITE_SPACE.sub(" ", folded).strip(" ")


@F.pandas_udf(StringType())
def _likeness(texts: pd.Series) -> pd.Series:
    return texts.map(likeness)


def song_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per song: its most played title, artist and album text, with plays and spellings.

    Plays are counted per exact spelling first, so Python sees each spelling once and a hit
    is a few rows.  Spark has no full case folding; its collations also match more than that.
    """
    spelled = json_plays(spark, tables_dir).groupBy("title", "artist", "album").agg(F.count("title").alias("plays")).where("plays > 0")
    # Each spelling votes for its title, its artist, its album and the pair of the first two.
    vote = lambda kind, text, other=F.lit(None).cast("string"): F.struct(F.lit(kind).alias("kind"), text.alias("text"), other.alias("other"))
    title, artist, album = F.col("title"), F.col("artist"), F.col("album")
    votes = F.explode(F.array(vote("title", title), vote("artist", artist), vote("album", album), vote("pair", title, artist)))
    song = ["song_title", "song_artist"]
    counted = (
        spelled.select(_likeness("title").alias(song[0]), _likeness("artist").alias(song[1]), votes.alias("vote"), "plays")
        .groupBy(*song, "vote").agg(F.sum("plays").alias("plays"))
    )

    def usual(kind: str) -> Column:
        text = F.col("vote.text")
        return F.min(F.when((F.col("vote.kind") == kind) & text.isNotNull(), F.struct(-F.col("plays"), text.alias("text"))))["text"].alias(kind)

    pair = F.col("vote.kind") == "pair"
    return counted.groupBy(*song).agg(
        usual("title"), usual("artist"), usual("album"), F.count_if(pair).alias("spellings"), F.sum(F.when(pair, F.col("plays"))).alias("plays")
    ).drop(*song)


def write_song_catalog(spark: SparkSession, tables_dir: str, table: str) -> int:
    """Write the song table as the next version of ``table``; returns the version's number."""
    return write_version(song_catalog(spark, tables_dir), table)
