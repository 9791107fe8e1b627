"""Checks of the component feed across units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eolaudit.functions import str_strip
from eolaudit.operators.components import components
from eolaudit.operators.scope import SERIAL
from eolaudit.session import staged


def serial_duplicates(components: DataFrame) -> DataFrame:
    """(component_serial, unit_serial_number, n_rows, n_units): recorded serials that stand on two units or more.

    Serials are compared without white space at both ends; rows without one, or
    without a unit, don't count. Rows are counted per serial and unit first. The
    serials found on several units are written out before they are joined back,
    so that Spark can split a placeholder that stands on most units.
    """
    serial = str_strip("component_serial_number")
    pairs = staged(components.select(serial.alias("component_serial"), SERIAL)
                   .filter((F.col("component_serial") != "") & F.col(SERIAL).isNotNull())
                   .groupBy("component_serial", SERIAL).agg(F.count("*").alias("n_rows")))
    shared = staged(pairs.groupBy("component_serial").agg(F.count("*").alias("n_units")).filter("n_units > 1"))
    return pairs.join(shared, "component_serial")


def recall_groups(recorded: DataFrame) -> DataFrame:
    """(unit_serial_number, group_id, n_units, n_serials): units to inspect together in a recall.

    Units with a recorded serial in common belong to one group, and so do units
    linked through others. group_id is the group's least unit, n_serials the
    number of serials that link it. Units that share no serial have no row.

    Each serial links its units to the least of them, so a serial on very many
    units takes as many links as it has units, not one for each pair.
    """
    shared = serial_duplicates(recorded).select("component_serial", SERIAL)
    least = staged(shared.groupBy("component_serial").agg(F.min(SERIAL).alias("least")))
    members = staged(components(shared.join(least, "component_serial"), SERIAL, "least"))
    serials = (least.join(members, F.col("least") == F.col("node"))
               .groupBy("root").agg(F.count("*").alias("n_serials")))
    sizes = members.groupBy("root").agg(F.count("*").alias("n_units"))
    groups = staged(sizes.join(serials, "root"))
    return members.join(groups, "root").select(
        F.col("node").alias(SERIAL), F.col("root").alias("group_id"), "n_units", "n_serials")
