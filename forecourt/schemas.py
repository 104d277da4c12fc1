"""Schemas of the records that the library reads and writes."""

# Column names and types of a cleaned listing, in table order.
LISTING_TYPES = {
    "vin": "string",
    "firstSeen": "date",
    "lastSeen": "date",
    "msrp": "double",
    "askPrice": "double",
    "mileage": "double",
    "isNew": "boolean",
    "brandName": "string",
    "modelName": "string",
    "vf_ModelYear": "int",
    "vf_Seats": "int",
    "dealerId": "string",
}
LISTING_COLUMNS = tuple(LISTING_TYPES)
LISTING_KEY = ("vin", "firstSeen")
RAW_LISTING_SCHEMA = ", ".join(f"{name} string" for name in LISTING_COLUMNS)

# Fields of a US classified ad, in the order used by the export and the JSON message.
US_AD_FIELDS = (
    "id",
    "url",
    "region",
    "region_url",
    "price",
    "year",
    "manufacturer",
    "model",
    "condition",
    "cylinders",
    "fuel",
    "odometer",
    "title_status",
    "transmission",
    "VIN",
    "drive",
    "size",
    "type",
    "paint_color",
    "image_url",
    "description",
    "county",
    "state",
    "lat",
    "long",
    "posting_date",
)
# Fields selected by default when decoding a US ad.
US_AD_COLUMNS = (
    "id",
    "url",
    "price",
    "year",
    "manufacturer",
    "model",
    "condition",
    "fuel",
    "odometer",
    "title_status",
    "transmission",
    "VIN",
    "drive",
    "size",
    "type",
    "state",
    "posting_date",
)
# US fields that are cast during decoding. All others, including the model year, remain strings.
US_AD_TYPES = {
    "id": "bigint",
    "price": "double",
    "odometer": "double",
    "lat": "double",
    "long": "double",
    "posting_date": "date",
}

# Fields of a European classified ad, in the order used by the export and the JSON message.
EU_AD_FIELDS = (
    "maker",
    "model",
    "mileage",
    "manufacture_year",
    "engine_displacement",
    "engine_power",
    "body_type",
    "color_slug",
    "stk_year",
    "transmission",
    "door_count",
    "seat_count",
    "fuel_type",
    "date_created",
    "date_last_seen",
    "price_eur",
)

# Message topics for US and European ads.
US_TOPIC = "usa_cars"
EU_TOPIC = "eu_cars"

MESSAGE_SCHEMA = "msg_offset bigint, key binary, value binary, timestamp timestamp"
EXPORT_LINE_SCHEMA = "line_id bigint, file_name string, line string"
REVIEW_SCHEMA = "review_id bigint, id bigint, verdict string"
