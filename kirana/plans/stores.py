"""Stores and their staff: app accounts for store staff, reassignment of stores to area
managers and staff from a roster, a contact directory, and the stores near each store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.functions import haversine_km
from kirana.operators import collect_ordered
from kirana.schemas import ROSTER_FILE
from kirana.session import new_run_dir
from kirana.sources import Tables, write_table
from kirana.sources.files import read_csv
from kirana.sources.outbox import request_body, write_outbox


def build_users(stores: DataFrame, role: str = "SAE", country_code: str = "+91") -> DataFrame:
    """One account per staff phone number: the name of its first store row (store_id
    order, even when null), all its stores in that order, duplicates kept."""
    rows = stores.where(F.col("sae_details").isNotNull() & F.col("sae_details.phone_number").isNotNull()).select(
        F.col("sae_details.phone_number").alias("phone_number"), F.col("sae_details.name").alias("name"), "store_id")
    first = rows.groupBy("phone_number").agg(F.min_by("name", "store_id").alias("name"))
    lists = collect_ordered(rows, ["phone_number"], "store_id", ["store_id"], name="stores")
    return first.join(lists, "phone_number").select(
        F.concat(F.lit(country_code), F.col("phone_number")).alias("phone"), "name", "stores",
        F.lit(role).alias("role"))


def _people(stores: DataFrame) -> DataFrame:
    """(id, role, name, phone_number, store_id) for every named person of every store."""
    pairs = F.array(F.struct(F.col("area_manager").alias("p"), F.lit("AM").alias("role")),
                    F.struct(F.col("sae_details").alias("p"), F.lit("SAE").alias("role")))
    return (stores.select("store_id", F.inline(pairs))
            .where(F.col("p").isNotNull() & F.col("p.id").isNotNull())
            .select(F.col("p.id").alias("id"), "role", F.col("p.name").alias("name"),
                    F.col("p.phone_number").alias("phone_number"), "store_id"))


def store_staff_directory(stores: DataFrame) -> DataFrame:
    """One contact per (person, role): first non-null name and phone in store_id order and
    the number of stores naming them."""
    p = _people(stores)
    return p.groupBy("id", "role").agg(_first_set("name").alias("name"),
                                       _first_set("phone_number").alias("phone_number"),
                                       F.countDistinct("store_id").alias("stores"))


def _first_set(c: str):
    """The first non-null value of ``c`` in store_id order."""
    return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("store_id")))


def roster_people(roster: DataFrame) -> DataFrame:
    """Flatten a roster (store_id, am, am_ph, am_id, sae, sae_ph, sae_id) into
    (id, role, name, store_id); the first row per store wins."""
    first = roster.groupBy("store_id").agg(F.min_by(F.struct(*[c for c in roster.columns if c != "store_id"]),
                                                    F.col("store_id")).alias("r")).select("store_id", "r.*")
    pairs = F.array(F.struct(F.col("am_id").alias("id"), F.col("am").alias("name"), F.lit("AM").alias("role")),
                    F.struct(F.col("sae_id").alias("id"), F.col("sae").alias("name"), F.lit("SAE").alias("role")))
    return first.select("store_id", F.inline(pairs)).where(F.col("id").isNotNull())


def reassign_stores(roster: DataFrame) -> dict[str, DataFrame]:
    """Partners' new store lists and each store's area manager and staff member.

    Every partner named in the roster loses their previous stores; each then gets the
    sorted roster stores that name them. The name is the first non-empty one in store_id
    order; anyone named as an area manager anywhere is an 'AM'."""
    p = roster_people(roster)
    named = F.when(F.col("name").isNotNull() & (F.col("name") != ""), F.col("store_id"))
    partners = p.groupBy("id").agg(
        F.min_by("name", named).alias("name"),
        F.max(F.col("role") == "AM").alias("_am"),
        F.array_sort(F.collect_set("store_id")).alias("stores"))
    partners = partners.select(F.col("id").alias("partner_id"), "name",
                               F.when(F.col("_am"), F.lit("AM")).otherwise(F.lit("SAE")).alias("role"), "stores")
    first = roster.groupBy("store_id").agg(F.min_by(F.struct(*[c for c in roster.columns if c != "store_id"]),
                                                    F.col("store_id")).alias("r")).select("store_id", "r.*")
    assignments = first.select(
        "store_id",
        F.when(F.col("am_id").isNotNull(), F.struct(F.col("am_id").alias("id"), F.col("am").alias("name"),
                                                    F.col("am_ph").alias("phone_number"))).alias("area_manager"),
        F.when(F.col("sae_id").isNotNull(), F.struct(F.col("sae_id").alias("id"), F.col("sae").alias("name"),
                                                     F.col("sae_ph").alias("phone_number"))).alias("sae_details"))
    return {"partners": partners, "assignments": assignments}


def stores_as_roster(stores: DataFrame) -> DataFrame:
    """The roster layout of a stores table (one row per store)."""
    return stores.select("store_name", "store_id", F.col("area_manager.name").alias("am"),
                         F.col("area_manager.phone_number").alias("am_ph"), F.col("area_manager.id").alias("am_id"),
                         F.col("sae_details.name").alias("sae"), F.col("sae_details.phone_number").alias("sae_ph"),
                         F.col("sae_details.id").alias("sae_id"))


EARTH_KM = 6371.0


def nearby_stores(stores: DataFrame, within_km: float = 10.0) -> DataFrame:
    """For every store, the others within a great-circle distance, nearest first.

    Stores are placed on a globe that is cut into cubes with edges of that distance. Two stores that near
    lie in the same cube or in cubes that touch, also at the poles and across the 180th meridian, so each
    store is compared with the stores of 27 cubes only.
    """
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    edge = within_km * 1.000001       # rounding must not part two neighbours
    placed = stores.where("lat is not null and lng is not null").select(
        "store_id", "lat", "lng", *[F.floor(a * EARTH_KM / edge).alias(c) for a, c in zip(axes, "xyz")])
    around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    spread = placed.select(F.col("store_id").alias("neighbour_id"), F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), "x", "y", "z")
    for c in "xyz":
        spread = spread.withColumn("_d", F.explode(around)).withColumn(c, F.col(c) + F.col("_d")).drop("_d")
    near = (placed.join(spread, ["x", "y", "z"]).where("store_id <> neighbour_id")
            .select("store_id", "neighbour_id", haversine_km("lat", "lng", "_lat", "_lng", EARTH_KM).alias("distance_km")).where(F.col("distance_km") <= within_km))
    order = Window.partitionBy("store_id").orderBy("distance_km", "neighbour_id")
    return near.select("store_id", "neighbour_id", F.row_number().over(order).alias("position"), "distance_km")


# ---------------------------------------------------------------- write jobs

def build_users_job(spark: SparkSession, t: Tables, outbox: str) -> DataFrame:
    """Write one account-creation request per staff phone number to the outbox."""
    users = build_users(t.stores)
    write_outbox(request_body(users, users.columns), outbox, "phone")
    return users


def reassign_stores_job(spark: SparkSession, stores: DataFrame, roster_path: str, out: str) -> DataFrame:
    """Read a headed roster by column name; write the next stores table with each roster
    store's area manager and staff member (stores not on the roster keep theirs), and each
    partner's sorted store list (which replaces their previous stores). Returns the partners."""
    res = reassign_stores(read_csv(spark, roster_path, ROSTER_FILE, by="name"))
    listed = res["assignments"].select("store_id", F.struct("area_manager", "sae_details").alias("_new"))
    next_stores = stores.join(listed, "store_id", "left").select(*[
        F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c)
        if c in ("area_manager", "sae_details") else F.col(c) for c in stores.columns])
    write_table(next_stores, f"{out}/stores")
    return write_table(res["partners"], f"{out}/partners")


# ---------------------------------------------------------------- entry points

def run_build_users(spark: SparkSession, root: str) -> DataFrame:
    return build_users_job(spark, Tables(spark, root), new_run_dir(spark, "user_outbox"))


def run_store_staff_directory(spark: SparkSession, root: str) -> DataFrame:
    return store_staff_directory(Tables(spark, root).stores)


def run_nearby_stores(spark: SparkSession, root: str) -> DataFrame:
    return nearby_stores(Tables(spark, root).stores)


# ---------------------------------------------------------------- reference SQL (DuckDB)

NEARBY_STORES_SQL = """
WITH d AS (SELECT a.store_id, b.store_id AS neighbour_id, 2 * 6371.0 * asin(least(1, sqrt(
             sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2))) AS distance_km
           FROM stores a JOIN stores b ON a.store_id <> b.store_id)
SELECT store_id, neighbour_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY distance_km, neighbour_id) AS INT) AS position, distance_km
FROM d WHERE distance_km <= 10
"""

BUILD_USERS_SQL = """
SELECT '+91' || sae_details.phone_number AS phone, arg_min(sae_details.name, store_id) AS name,
       list(store_id ORDER BY store_id) AS stores, 'SAE' AS role
FROM stores WHERE sae_details IS NOT NULL AND sae_details.phone_number IS NOT NULL
GROUP BY sae_details.phone_number
"""

_PEOPLE = """
WITH p AS (
  SELECT area_manager.id AS id, 'AM' AS role, area_manager.name AS name, area_manager.phone_number AS phone_number,
         store_id FROM stores WHERE area_manager IS NOT NULL AND area_manager.id IS NOT NULL
  UNION ALL
  SELECT sae_details.id, 'SAE', sae_details.name, sae_details.phone_number, store_id FROM stores
  WHERE sae_details IS NOT NULL AND sae_details.id IS NOT NULL)
"""

STORE_STAFF_DIRECTORY_SQL = _PEOPLE + """
SELECT id, role, arg_min(name, store_id) FILTER (WHERE name IS NOT NULL) AS name,
       arg_min(phone_number, store_id) FILTER (WHERE phone_number IS NOT NULL) AS phone_number,
       count(DISTINCT store_id) AS stores
FROM p GROUP BY id, role
"""
