"""Polygon layers delivered as GeoJSON files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longitude and latitude on WGS84, which a layer without a coordinate system has.
WGS84 = 4326

#: Coordinates stay text until the type of the geometry says how deep they are nested.
LAYER = """name STRING, crs STRUCT<properties: STRUCT<name: STRING>>, features ARRAY<STRUCT<
    properties: STRUCT<code: STRING, nom: STRING, surface_km2: DOUBLE>,
    geometry: STRUCT<type: STRING, coordinates: STRING>>>"""


def _polygons(geometry: Column) -> Column:
    """Polygons, rings and vertices of a geometry; null if it has no surface."""
    nested = "ARRAY<ARRAY<ARRAY<DOUBLE>>>"
    text = geometry["coordinates"]
    polygons = (F.when(geometry["type"] == "Polygon", F.array(F.from_json(text, nested)))
                .when(geometry["type"] == "MultiPolygon", F.from_json(text, f"ARRAY<{nested}>")))
    vertex = lambda v: F.struct(v[0].alias("x"), v[1].alias("y"))
    return F.transform(polygons, lambda rings: F.transform(rings, lambda ring: F.transform(ring, vertex)))


def read_layers(files: DataFrame) -> DataFrame:
    """One row for each territory of the ``.geojson`` files among ``files``.

    ``files`` has ``file_name`` and ``content`` (binary).  Rows have ``layer``, ``code``, ``label``,
    ``surface_km2``, ``srid`` and ``polygons``, nested like those of the territory table.  Repeated
    features come once, those without a surface are left out, and heights are dropped.
    """
    layer = F.from_json(F.decode("content", "UTF-8"), LAYER)
    system = F.regexp_extract("layer.crs.properties.name", "EPSG:.*?([0-9]+)$", 1)
    features = (files.where(F.col("file_name").endswith(".geojson")).select(layer.alias("layer"))
                .select(F.col("layer.name").alias("layer"),
                        F.coalesce(system.try_cast("int"), F.lit(WGS84)).alias("srid"),
                        F.explode("layer.features").alias("feature")))
    return features.select(
        "layer", F.col("feature.properties.code").alias("code"), F.col("feature.properties.nom").alias("label"),
        F.col("feature.properties.surface_km2").alias("surface_km2"), "srid",
        _polygons(F.col("feature.geometry")).alias("polygons")).where("polygons IS NOT NULL").distinct()
