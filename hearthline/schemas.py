"""Schemas for every table that the library reads or writes."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Insertion order, used to choose between rows with duplicate keys. Not part of a table's declared schema.
ROW_NO_SCHEMA = struct(row_no=LONG)

READING_SCHEMA = struct(
    datetime=TIMESTAMP, status=STRING, price=DOUBLE, days_on_market=INT
)

ATTRIBUTES_SCHEMA = struct(
    address=STRING,
    loc_bin=STRING,
    postal=STRING,
    street=STRING,
    city=STRING,
    postal_first=STRING,
    postal_last=STRING,
    url=STRING,
    description=STRING,
    mls_no=LONG,
    pid=LONG,
    list_date=DATE,
    assessment=DOUBLE,
    assessment_year=INT,
    bedrooms=DOUBLE,
    bathrooms=DOUBLE,
    sqft_mla=DOUBLE,
    sqft_tla=DOUBLE,
    lot_size=STRING,
    agent=STRING,
    prop_type=STRING,
    building_style=STRING,
    parcel_size=DOUBLE,
    building_age=DOUBLE,
    heating=STRING,
    land_features=STRING,
    water=STRING,
    sewer=STRING,
    foundation=STRING,
    basement=STRING,
    driveway=STRING,
    fuel_type=STRING,
    utilities=STRING,
    features=STRING,
    roof=STRING,
    flooring=STRING,
    garage=STRING,
    garage_type=STRING,
    waterfront=STRING,
    rental_equipment=STRING,
    exterior=STRING,
    compliments_of=STRING,
    style=STRING,
    school_elem=STRING,
    school_jrhigh=STRING,
    school_high=STRING,
    condo_fee=DOUBLE,
    unit=STRING,
    postal_city=STRING,
    peninsula=STRING,
)

COORDINATES_SCHEMA = struct(lat=DOUBLE, lon=DOUBLE)
PLACE_SCHEMA = struct(
    osm_id=LONG,
    place_id=LONG,
    osm_type=STRING,
    osm_importance=DOUBLE,
    osm_displayname=STRING,
)
GEOCODE_RESULT_SCHEMA = struct(COORDINATES_SCHEMA, PLACE_SCHEMA)

PROPERTIES_SCHEMA = struct(
    struct(prop_id=LONG, last_update=TIMESTAMP), ATTRIBUTES_SCHEMA, source_file=STRING
)
UPDATES_SCHEMA = struct(
    struct(update_id=LONG, prop_id=LONG), READING_SCHEMA, source_file=STRING
)
GEOCODES_SCHEMA = struct(struct(address=STRING), GEOCODE_RESULT_SCHEMA)
POSTALS_SCHEMA = struct(
    struct(postal_code=STRING, place_name=STRING, province=STRING, fsa_province=INT),
    COORDINATES_SCHEMA,
)

PAGES_SCHEMA = struct(
    fetch_id=LONG, fetched_at=TIMESTAMP, run_no=INT, url=STRING, html=STRING
)
FAILED_URLS_SCHEMA = struct(url=STRING, failed_on=DATE, archived=BOOLEAN)
SCRAPE_LINES_SCHEMA = struct(line_id=LONG, source_file=STRING, raw_line=STRING)
GAZETTEER_SCHEMA = struct(
    struct(hit_id=LONG, address_norm=STRING, coords=COORDINATES_SCHEMA), PLACE_SCHEMA
)
LEGACY_LISTINGS_SCHEMA = struct(
    ROW_NO_SCHEMA, READING_SCHEMA, ATTRIBUTES_SCHEMA, GEOCODE_RESULT_SCHEMA
)
POSTAL_CODES_SCHEMA = struct(
    postal_code=STRING,
    place_name=STRING,
    fsa_province=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
LEXICON_SCHEMA = struct(word=STRING, sentiment=STRING)

# Log tables that jobs write to a workspace. ``run`` identifies the scheduled run that wrote the row.
FETCH_LOG_SCHEMA = struct(
    fetch_id=LONG,
    fetched_at=TIMESTAMP,
    source_file=STRING,
    url=STRING,
    outcome=STRING,
    run=STRING,
    fetched_on=DATE,
)
FAILURE_LOG_SCHEMA = struct(url=STRING, failed_on=DATE, fetch_id=LONG, run=STRING)
RETRY_LOG_SCHEMA = struct(
    failed_on=DATE,
    url=STRING,
    times_logged=LONG,
    retry_on=DATE,
    route=STRING,
    fetch_id=LONG,
    outcome=STRING,
)
REJECTED_LINES_SCHEMA = struct(
    source_file=STRING, line_id=LONG, verdict=STRING, raw_line=STRING
)
LOAD_LOG_SCHEMA = struct(source_file=STRING, table_name=STRING, rows_added=LONG)


class SchemaError(ValueError):
    """Raised when a dataset's columns do not match the table's declared schema."""


def require_columns(
    table_name: str,
    columns: list[str],
    expected_columns: list[str],
    *,
    exactly: bool = False,
) -> None:
    """Raise ``SchemaError`` if expected columns are missing or, when ``exactly`` is set, extra columns are present."""
    missing = [name for name in expected_columns if name not in columns]
    if missing:
        raise SchemaError(
            f"{table_name} lacks the declared column(s): {', '.join(missing)}"
        )
    extra = [name for name in columns if name not in expected_columns]
    if exactly and extra:
        raise SchemaError(
            f"{table_name} does not declare the column(s): {', '.join(extra)}"
        )
