"""The delivery document: state features with their campaigns and cities,
campaign summaries and grand totals, and its GeoJSON publication.

All tables of the document derive from one (state, city, campaign) grain
that a single aggregation over the hits produces; batch reports and the
live stream share :class:`DeliveryDocument`.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shopcast.operators import delivery as D
from shopcast.session import materialize
from shopcast.sources.tables import DELIVERY_TABLES, table, tables


class DeliveryDocument:
    """The tables of the delivery document, each built when first asked for, from a (state, city, campaign) grain."""

    def __init__(self, fine: DataFrame, bookings: DataFrame, shapes: DataFrame):
        self.fine, self.bookings, self.shapes = fine, bookings, shapes

    @cached_property
    def campaign_delivery(self) -> DataFrame:
        return D.campaign_delivery(None, self.bookings, self.fine)

    @cached_property
    def delivery_totals(self) -> DataFrame:
        return D.delivery_totals(self.campaign_delivery)

    @cached_property
    def state_delivery(self) -> DataFrame:
        return D.state_delivery(None, self.bookings, self.fine)

    @cached_property
    def state_coverage(self) -> DataFrame:
        return D.state_coverage(self.state_delivery, D.unserved_states(self.fine, self.bookings))

    @cached_property
    def state_features(self) -> DataFrame:
        return D.attach_shapes(self.state_coverage, self.shapes)

    @cached_property
    def features(self) -> DataFrame:
        """The state features with one geometry per state."""
        return D.one_feature_per_state(self.state_features)

    @cached_property
    def nested_state_delivery(self) -> DataFrame:
        pairs = D.state_campaign_delivery(None, self.bookings, self.fine)
        return D.nest_delivery(self.state_delivery, pairs, D.city_campaign_delivery(None, self.fine))

    @cached_property
    def delivery_report(self) -> DataFrame:
        """All sections as rows: ``section`` is 'state' (a feature with its campaigns and cities), 'campaign' (a
        summary) or 'total' (one row); columns of the other sections are NULL."""
        nested = self.nested_state_delivery.select("state", "campaigns", "cities")
        sections = {"state": self.features.join(nested, "state", "left"), "campaign": self.campaign_delivery, "total": self.delivery_totals}
        rows = [df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()]
        return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), rows)


def _feature_json() -> F.Column:
    geometry = F.when(
        F.col("coordinates").isNotNull(), F.struct(F.col("geometry_type").alias("type"), F.parse_json("coordinates").alias("coordinates"))
    )
    props = F.struct("state", "served", "booked", "density_class")
    return F.to_json(F.struct(F.lit("Feature").alias("type"), F.col("state").alias("id"), props.alias("properties"),
                              geometry.alias("geometry")), {"ignoreNullFields": "false"})


def write_feature_collection(features: DataFrame, campaigns: DataFrame, totals: DataFrame, path: str) -> None:
    """Write one GeoJSON FeatureCollection document to the folder ``path``:
    the state features, plus ``campaigns`` and ``totals`` members beside them.

    The document holds one feature per shaped state and one summary per
    served campaign, so its size is bounded by the shapes and bookings
    tables, not by the impressions; it is assembled by one global aggregation
    and written by one task.
    """
    pieces = (
        features.select(F.lit(0).alias("section"), F.col("state").alias("k"), _feature_json().alias("j"))
        .unionByName(campaigns.select(F.lit(1).alias("section"), F.col("campaign_name").alias("k"),
                                      F.to_json(F.struct(*campaigns.columns)).alias("j")))
        .unionByName(totals.select(F.lit(2).alias("section"), F.lit("").alias("k"),
                                   F.to_json(F.struct(*totals.columns)).alias("j")))
    )
    all_pieces = F.sort_array(F.collect_list(F.struct("section", "k", "j")))

    def section(n: int) -> F.Column:
        return F.array_join(F.transform(F.filter(all_pieces, lambda p: p["section"] == n), lambda p: p["j"]), ",")

    doc = pieces.agg(
        F.concat(
            F.lit('{"type":"FeatureCollection","features":['), section(0),
            F.lit('],"campaigns":['), section(1),
            F.lit('],"totals":'), F.coalesce(F.nullif(section(2), F.lit("")), F.lit("null")),
            F.lit("}"),
        ).alias("value")
    )
    doc.coalesce(1).write.mode("overwrite").text(path)


_READ_BACK = StructType([
    StructField("type", StringType()),
    StructField("features", ArrayType(StructType([
        StructField("id", StringType()),
        StructField("properties", StructType([StructField("served", LongType()), StructField("booked", LongType())])),
        StructField("geometry", StructType([StructField("type", StringType())])),
    ]))),
])


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Features of a written collection: ``id, served, booked, geometry_type``."""
    doc = spark.read.schema(_READ_BACK).option("multiLine", True).json(path)
    f = doc.select(F.inline("features"))
    return f.select("id", F.col("properties.served").alias("served"), F.col("properties.booked").alias("booked"),
                    F.col("geometry.type").alias("geometry_type"))


def load_document(spark: SparkSession, folder: str, advertiser: str | None = None, campaign: str | None = None) -> DeliveryDocument:
    """The document of a folder's impressions, optionally only those of one advertiser, of one campaign, or of both."""
    impressions, *lookups = tables(spark, folder, *DELIVERY_TABLES)
    if campaign is not None:
        impressions = impressions.where(F.col("campaign_name") == campaign)
    hits = D.weighted_hits(impressions, *lookups, advertiser=advertiser)
    fine = materialize(D.city_campaign_grain(hits), "delivery_grain")
    return DeliveryDocument(fine, table(spark, folder, "bookings"), table(spark, folder, "region_shapes"))
