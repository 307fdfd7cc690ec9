"""Monthly commission statements per sales channel, with corrections to earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.dates import month_start
from fleetlens.operators.joins import broadcast_if_small


def agency_commission_statements(reservations: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per agency and month: commission on the month's pickups, corrections of earlier months, and both.

    A month's statement holds what was known when the month closed. A booking's versions are read
    once: the last one sent in a month is what the closes from that month on know, until a newer one
    takes its place. It adds its commission to the first close that sees both the version and the
    pickup, and takes it back at the close that knows better, so no close is computed as a whole.
    """
    sent, booking = month_start("updated_at"), Window.partitionBy("reservation_id")
    rows = reservations.select("reservation_id", "agency_id", "total_amount", month_start("pickup_datetime").alias("pickup"), sent.alias("sent"), "updated_at")
    last = F.row_number().over(Window.partitionBy("reservation_id", "sent").orderBy(F.desc("updated_at")))
    known = rows.withColumn("nth", last).where("nth = 1").withColumn("replaced", F.lead("sent").over(booking.orderBy("sent")))
    due = F.greatest("sent", "pickup")
    stated = known.where(F.col("replaced").isNull() | (due < F.col("replaced"))).join(
        broadcast_if_small(agencies.select("agency_id", "agency_name", "commission_pct")), "agency_id"
    )
    # Hundredths of a percent of money, so that sums stay exact.
    share, nothing = F.col("total_amount") * F.col("commission_pct").cast("decimal(5,0)"), F.lit(0).cast("decimal(18,2)")
    entries = stated.select(
        "agency_id",
        "agency_name",
        F.inline(
            F.array(
                F.struct(due.alias("month"), share.alias("total"), F.when(due == F.col("pickup"), share).otherwise(nothing).alias("new")),
                F.struct(F.col("replaced").alias("month"), (-share).alias("total"), nothing.alias("new")),
            )
        ),
    )
    sums = entries.where("month is not null").groupBy("agency_id", "agency_name", "month").agg(
        *[(F.coalesce(F.sum(c), nothing).cast("decimal(24,2)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(26,4)").alias(c) for c in ("total", "new")]
    )
    corrections = (F.col("total") - F.col("new")).cast("decimal(26,4)")
    return sums.where("total != 0 or new != 0").select(
        "agency_id", "agency_name", F.date_format("month", "yyyy-MM").alias("mes"), F.col("new").alias("new_commission"), corrections.alias("corrections"), "total"
    )
