"""Declared schemas of the raw tables.

Each raw export is read with its declared schema rather than an inferred one,
so a changed or malformed file fails the job instead of silently changing types.
Columns listed in ``REQUIRED`` are promised to be filled in every row.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG, INT, DOUBLE, STRING = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
DATE, TS, BOOL = T.DateType(), T.TimestampNTZType(), T.BooleanType()

SCHEMAS: dict[str, T.StructType] = {
    "flat_ads": _schema(
        ("ad_id", LONG), ("exported_at", TS), ("loaded_at", TS), ("locality_id", INT),
        ("first_day_exposition", DATE), ("days_exposition", DOUBLE), ("last_price", DOUBLE),
        ("total_area", DOUBLE), ("living_area", DOUBLE), ("kitchen_area", DOUBLE),
        ("rooms", INT), ("ceiling_height", DOUBLE), ("floors_total", INT), ("floor", INT),
        ("is_apartment", BOOL), ("studio", BOOL), ("open_plan", BOOL), ("balcony", INT),
        ("airports_nearest", DOUBLE), ("city_centers_nearest", DOUBLE),
        ("parks_around3000", INT), ("description", STRING)),
    "localities": _schema(
        ("locality_id", INT), ("locality_name", STRING), ("settlement_type", STRING),
        ("zone", STRING)),
    "companies": _schema(
        ("company_id", LONG), ("name", STRING), ("category_code", STRING), ("status", STRING),
        ("founded_at", DATE), ("closed_at", DATE), ("domain", STRING),
        ("country_code", STRING), ("milestones", INT)),
    "company_rounds": _schema(
        ("funding_round_id", LONG), ("company_id", LONG), ("funded_at", DATE),
        ("funding_round_type", STRING), ("raised_amount", DOUBLE),
        ("pre_money_valuation", DOUBLE), ("participants", INT)),
    "company_deals": _schema(
        ("acquisition_id", LONG), ("acquiring_company_id", LONG),
        ("acquired_company_id", LONG), ("term_code", STRING), ("price_amount", DOUBLE),
        ("acquired_at", DATE)),
    "eateries": _schema(
        ("venue_id", LONG), ("name", STRING), ("category", STRING), ("address", STRING),
        ("district", STRING), ("hours", STRING), ("lat", DOUBLE), ("lng", DOUBLE),
        ("rating", DOUBLE), ("price", STRING), ("avg_bill", STRING), ("chain", INT),
        ("seats", INT)),
    "eatery_snapshots": _schema(
        ("venue_id", LONG), ("snapshot_on", DATE), ("name", STRING), ("category", STRING),
        ("district", STRING), ("chain", INT), ("rating", DOUBLE)),
    "gamers": _schema(
        ("player_id", LONG), ("nickname", STRING), ("race_name", STRING),
        ("class_name", STRING), ("gender", STRING), ("birth_date", DATE),
        ("registered_at", TS), ("server", STRING), ("payer", INT)),
    "game_purchases": _schema(
        ("transaction_id", LONG), ("player_id", LONG), ("purchased_at", TS),
        ("received_at", TS), ("item_code", INT), ("amount", DOUBLE), ("seller_id", STRING)),
    "app_sessions": _schema(
        ("session_id", STRING), ("user_id", STRING), ("session_date", DATE),
        ("session_start_ts", TS), ("install_date", DATE), ("session_number", INT),
        ("registration_flag", INT), ("page_counter", INT), ("region", STRING),
        ("device", STRING), ("loaded_at", TS)),
    "ab_members": _schema(
        ("user_id", STRING), ("test_name", STRING), ("test_group", STRING),
        ("assigned_at", TS), ("device", STRING)),
}

# Columns every row of a raw table fills.
REQUIRED: dict[str, tuple[str, ...]] = {
    "flat_ads": ("ad_id", "exported_at", "first_day_exposition", "floor", "last_price",
                 "loaded_at", "open_plan", "rooms", "studio", "total_area"),
    "localities": ("locality_id", "locality_name", "zone"),
    "companies": ("company_id", "milestones", "name", "status"),
    "company_rounds": ("company_id", "funding_round_id", "funding_round_type",
                       "participants", "pre_money_valuation", "raised_amount"),
    "company_deals": ("acquired_company_id", "acquiring_company_id", "acquisition_id",
                      "price_amount"),
    "eateries": ("address", "category", "chain", "district", "lat", "lng", "name",
                 "venue_id"),
    "eatery_snapshots": ("category", "chain", "district", "name", "snapshot_on", "venue_id"),
    "gamers": ("nickname", "payer", "player_id", "race_name", "registered_at", "server"),
    "game_purchases": ("amount", "item_code", "player_id", "purchased_at", "received_at",
                       "transaction_id"),
    "app_sessions": ("install_date", "loaded_at", "page_counter", "region",
                     "registration_flag", "session_date", "session_id", "session_number",
                     "session_start_ts", "user_id"),
    "ab_members": ("assigned_at", "device", "test_group", "test_name", "user_id"),
}
