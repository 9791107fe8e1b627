"""Per-row flags and lookups on the component and checklist feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eolaudit.config import DEFAULT, AuditConfig
from eolaudit.functions import family_of, serial_label, str_cast_length

SERIAL = "unit_serial_number"


def override_display_order(req_comps: DataFrame, pinned_components: DataFrame,
                           cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Give pinned components their pinned order and a pinned flag.

    pinned is true when component_descp exactly equals a pinned name; its
    display_order is then the pinned value even where the feed's is null.
    Sorting by (pinned, display_order) puts pinned components after all
    ordinary ones, however large the ordinary orders get. The feed's order is
    kept as feed_display_order.
    """
    pins = pinned_components.select(
        F.col("component_descp"), F.col("display_order").alias("_pin_order")
    )
    df = req_comps.join(pins, "component_descp", "left")
    pinned = F.col("_pin_order").isNotNull()
    return df.withColumns({
        "feed_display_order": F.col("display_order"),
        "pinned": pinned,
        "display_order": F.when(pinned, F.col("_pin_order")).otherwise(F.col("display_order")),
    }).drop("_pin_order")


def flag_present(df: DataFrame, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Add serial_text, serial_length and present ('Yes' or null).

    A null recorded serial reads as the text 'nan' and so counts as present;
    only white space or an empty text is missing. strict_blanks treats null
    as missing too.
    """
    text, length = str_cast_length("component_serial_number")
    present = length > 0
    if cfg.strict_blanks:
        present = present & F.col("component_serial_number").isNotNull()
    return df.withColumns({
        "serial_text": text,
        "serial_length": length,
        "present": F.when(present, F.lit("Yes")),
    })


def component_flags(req_comps: DataFrame, pinned_components: DataFrame,
                    cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Component rows with pinned order, presence flag, family and unit label."""
    df = flag_present(override_display_order(req_comps, pinned_components, cfg), cfg)
    return df.withColumns({"family": family_of(SERIAL, cfg), "unit": serial_label(SERIAL, cfg)})


def rank_checks(checklist: DataFrame, check_ranks: DataFrame,
                cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Map each check description to its rank, keeping the feed's order otherwise.

    Adds ranked, cab_listed and item_order (the rank when ranked, else the
    feed's order); the feed's value is kept as feed_item_order. Descriptions
    match exactly, so lower-cased or padded variants stay unranked.
    """
    ranks = check_ranks.select(
        F.col("check_description"), F.col("rank").alias("_rank"), F.col("cab").alias("_cab")
    )
    df = checklist.join(ranks, "check_description", "left")
    ranked = F.col("_rank").isNotNull()
    return df.withColumns({
        "feed_item_order": F.col("item_order"),
        "ranked": ranked,
        "cab_listed": F.coalesce(F.col("_cab"), F.lit(False)),
        "item_order": F.when(ranked, F.col("_rank")).otherwise(F.col("item_order")),
    }).drop("_rank", "_cab")


def checklist_flags(checklist: DataFrame, check_ranks: DataFrame,
                    cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Checklist rows with rank, list membership, pass flag, family and unit label."""
    df = rank_checks(checklist, check_ranks, cfg)
    return df.withColumns({
        "passed": F.when(F.col("status") == F.lit(cfg.pass_status), F.lit("Yes")),
        "family": family_of(SERIAL, cfg),
        "unit": serial_label(SERIAL, cfg),
    })


def in_family_matrix(cfg: AuditConfig = DEFAULT):
    """Predicate of checklist rows that enter their family's checklist matrix:
    ranked checks for tractors, ranked cab checks for cabs."""
    return F.col("ranked") & (
        (F.col("family") == "tractor") | ((F.col("family") == "cab") & F.col("cab_listed"))
    )
