"""Bringing A and B up to date: what changed since an earlier collection, and a rewrite of only that."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faqforge.operators.records import KEYS
from faqforge.operators.rewrite import OK, b_from_rows, rewrite_rows
from faqforge.plans.collect import Collection
from faqforge.plans.store import StageStore
from faqforge.sources.model_replies import final_attempts
from faqforge.sources.tables import Tables

RECORD = ["feed_id", "record_key"]
# A record has changed when one of these columns differs.
COMPARED = ["category", "title", "question", "answer"]


def collection_before(tables: Tables, moment: str, store: StageStore | None = None) -> Collection:
    """The collection from the pages fetched before ``moment`` (UTC, ``YYYY-MM-DD HH:MM:SS``)."""
    early = F.col("fetched_at") < F.lit(moment).cast("timestamp_ntz")
    return Collection(tables.feeds, tables.list_pages.filter(early), tables.detail_pages.filter(early), store=store)


def collection_changes(earlier: Collection, present: Collection) -> DataFrame:
    """Records that were added, removed or changed between two collections.

    A record is known by its feed and id, or by its JSON where it has no id;
    one that only moved to another page or position hasn't changed.
    """
    old, new = (c.enriched.select(*RECORD, F.struct("source_id", *COMPARED).alias(side))
                for c, side in ((earlier, "old"), (present, "new")))
    both = old.join(new, RECORD, "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED]))
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("_differing") > 0, "changed")
    )
    latest = F.coalesce("new", "old")
    return both.select("*", differing.alias("_differing")).select(
        "feed_id",
        latest["source_id"].alias("source_id"),
        change.alias("change"),
        F.when(change == "changed", F.col("_differing")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        latest["question"].alias("question"),
        latest["answer"].alias("answer"),
    ).filter(F.col("change").isNotNull())


def _unchanged(earlier: Collection, present: Collection) -> DataFrame:
    """Keys of the present records whose texts are as they were, with the page and position that each had (``was``).

    Digests of the texts are compared, so the texts stay where they are.
    """
    digests = [F.coalesce(F.sha2(c, 256), F.lit("")) for c in COMPARED]
    digest = F.unhex(F.sha2(F.concat_ws(",", *digests), 256)).alias("digest")
    old = earlier.texts.select(*RECORD, digest, F.struct("page", "pos").alias("was"))
    return present.texts.select(*KEYS, "record_key", digest).join(old, [*RECORD, "digest"]).select(*KEYS, "was")


def refresh_rewrite(earlier: Collection, present: Collection, model_replies: DataFrame, model: str, instruction: str,
                    store: StageStore) -> DataFrame:
    """B of the present collection, with column ``reused``.

    Replies are logged by page and position.  An unchanged record is first rewritten from the reply logged at its
    earlier place, and that result is taken over if it is a success.  All other records take the reply at their present place.
    """
    place = F.struct("page", "pos")
    unchanged = store.materialize(_unchanged(earlier, present), "unchanged")
    moved = unchanged.filter(F.col("was") != place)
    finals = final_attempts(model_replies)
    earlier_finals = finals.withColumnsRenamed({"page": "was_page", "pos": "was_pos"}).join(
        moved.select(*KEYS, F.col("was.page").alias("was_page"), F.col("was.pos").alias("was_pos")), ["feed_id", "was_page", "was_pos"])
    replies = finals.join(moved, KEYS, "left_anti").unionByName(earlier_finals.drop("was_page", "was_pos"))

    def rewritten(texts: DataFrame, replies: DataFrame) -> DataFrame:
        return b_from_rows(rewrite_rows(texts, replies), model, instruction)

    first = store.materialize(rewritten(present.texts, replies).join(unchanged, KEYS, "left"), "rewritten")
    ok, was = F.col("status") == OK, F.col("was")
    # Moved records whose earlier rewrite was no success.  Usually they are few, and once stored, Spark knows that and moves no texts.
    again = F.coalesce((was != place) & ~ok, F.lit(False))
    keys = store.materialize(first.filter(again).select(*KEYS), "again")
    second = rewritten(present.texts.join(keys, KEYS, "left_semi"), final_attempts(model_replies.join(keys, KEYS, "left_semi")))
    b = first.filter(~again).withColumn("reused", was.isNotNull() & ok).drop("was").unionByName(second.withColumn("reused", F.lit(False)))
    return store.materialize(b.withColumn("reason", F.when(ok, F.lit("")).otherwise(F.col("reason"))), "refreshed")
