"""Builders for small test inputs. All addresses, names, URLs and text are synthetic."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.functions.fields import NUMBER_LABELS, OTHER_LABELS, TEXT_LABELS
from hearthline.sources.snapshot import TABLE_SCHEMAS
from tests.helpers import utc

NON_NULL_COLUMNS = set(
    "row_no line_id fetch_id hit_id fetched_at run_no failed_on archived raw_line address_norm".split()
)
BASE_URL = "https://sheets.example/property/cutsheet"


def frame(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Columns omitted from a dictionary are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to Spark, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with a snapshot table's schema. The leading id column defaults to the 1-based row number."""
    return frame(
        spark,
        TABLE_SCHEMAS[name],
        [
            {TABLE_SCHEMAS[name].names[0]: row_id, **row}
            for row_id, row in enumerate(rows, 1)
        ],
    )


def line(
    title="5 Elm Street, Halifax, B3H 1A1",
    mls=710012300,
    time="2020-09-04 12:00:00.900000",
    *fields,
) -> str:
    default_fields = [
        "Status: For Sale",
        "Price: $400,000",
        "Type Single Family",
        *([f"MLS® # {mls}"] if mls else []),
    ]
    return "\t".join(
        [
            time,
            title,
            f"{BASE_URL}/{mls}?view=2&print=1",
            "A bright home.",
            *default_fields,
            *fields,
            "",
        ]
    )


def page(
    title="5 Elm Street, Halifax, B3H 1A1", mls=710012300, description="A bright home."
) -> str:
    fields = [
        "Status: For Sale",
        "Price: $400,000",
        "Type Single Family",
        f"MLS&reg; # {mls}",
    ]
    return (
        f"<html><head><title>{title} - HomeSheet.example</title></head><body>"
        f'<div class="row-fluid printsmall">{description}</div>'
        f"<ul>{''.join(f'<li class=row>{field}</li>' for field in fields)}</ul></body></html>"
    )


# Deliberately malformed lines, one per parser edge case.
MALFORMED_LINES = [
    "",
    ",,,,",
    '""',
    "2020-09-04 12:00:00",
    "2020-09-04 12:00:00\t\tx",
    "2020-09-04 12:00:00\tOnly a title",
    "2020-02-30 12:00:00\tNo such day",
    "2020-09-04 24:00:00\tNo such hour",
    "2020-09-04 12:00:60\tNo such second",
    "2020-09-04 12:00:00.1234567\tSeven decimals",
    "2020-9-4 12:00:00\tShort date",
    "2020-03-08 02:30:00\tIn the hour that some zones skip",
    '2020-04-06 12:00:00.123456,12 Main St, Halifax, NS, B3H 1A1,https://v.example/1,"Great" home,Price: $399,900',
    "2020-04-06 12:00:00.123456,,https://v.example/2,,,Bedrooms: 3,,,,PID 7",
    "2020-04-06 12:00:00.123456,9 Oak Road,,https://v.example/3,,,https,Type Land",
    line(
        "Unit 3 Unit 4 5-12 Oak/Elm St, b2n-5a9, b2n-5a9", 7100, "2020-09-04 12:00:01"
    ),
    line(
        "B4A2C3 Unit 12",
        710012399123,
        "2020-09-04 12:00:02",
        "Price: $3,999",
        "Bedrooms: 3 + 1",
    ),
    line(
        "Lot 9 Pine Way, Truro, Nova Scotia - For Sale $99,900, ",
        None,
        "2020-09-04 12:00:03",
        "Price: call",
    ),
    line(
        "1 Fir Lane, B3K 2B2",
        710055500,
        "2020-09-04 12:00:04",
        "Assessment: $1,250,000,000 (19) (2020)",
    ),
    line(
        "1 Fir Lane, B3K 2B2",
        710055500,
        "2020-09-04 12:00:04.5",
        "Price and Condo Fee $310.50",
        "PID 12x",
    ),
    line(
        "1 Fir Lane, B3K 2B2",
        710055500,
        "2020-09-04 12:00:05",
        "List Date 2020-13-01",
        "Sq. Footage 3..5",
    ),
    line(
        "2 Fir Lane",
        710055600,
        "2020-09-04 12:00:06",
        "Old Building Style Style Cape",
        "Garage: Yes",
        "Garage: N/A",
    ),
    line(
        "2 Fir Lane",
        710055600,
        "2020-09-04 12:00:07",
        "Bathrooms: .25 Bedrooms: 4",
        "Total Fin Sq. Footage 1,280.",
    ),
    line(
        "3 Fir Lane",
        710055700,
        "2020-09-04 12:00:08",
        "PID 1234567890123456789",
        ": x",
        "Pool",
        " Dock : No",
    ),
]

# Fragments that are randomly concatenated into synthetic malformed lines for fuzzing.
LINE_FRAGMENTS = [
    *TEXT_LABELS,
    *NUMBER_LABELS,
    *OTHER_LABELS,
    *["\t", ",", " "] * 12,
    *'https|"|Unit 7 |, |b3h-1a1|B3K2B2|&print=1|Yes|None|:|$|1|250|1,5|.|00.123456|(2019)|2020-02-29|é'.split(
        "|"
    )
    * 2,
]

EDGE_CASE_FILE_NAMES = [
    "listings_202013400.csv",
    "listings_2020090499999999999.csv",
    "listings_20200904007.csv",
    "listings_202009041.csv ",
    "listings_202009041.csv\n",
    "listings_２02009041.csv",
    "../listings_202009041.csv",
    "",
]


def write_snapshot(folder: Path, tables: dict[str, pa.Table]) -> str:
    """Write a snapshot with the given tables and return its path. All other tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            tables.get(name, to_arrow_schema(schema).empty_table()),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_corrupted_snapshot(source: Path, folder: Path) -> str:
    """Copy a snapshot, injecting nulls, duplicate rows and keys, hot keys and malformed lines."""
    rng = np.random.default_rng(7)
    fuzzed_lines = [
        f"2020-09-03 08:00:00.{n:06}," + "".join(rng.choice(LINE_FRAGMENTS, 60))
        for n in range(300)
    ]
    extra_rows = {
        "scrape_lines": [
            {"source_file": "listings_202009039.csv", "raw_line": text}
            for text in MALFORMED_LINES + fuzzed_lines
        ]
        + [{"source_file": name, "raw_line": line()} for name in EDGE_CASE_FILE_NAMES],
        "listing_updates": [
            {"prop_id": 1, "datetime": utc(time), "status": "Sold", "price": price}
            for time, price in [
                ("1969-12-31 23:59:59.5", 250_000.0),
                ("2020-09-21 00:00:00", 260_000.0),
            ]
        ],
    }
    hot_keys = {
        "listing_properties": "pid",
        "listing_updates": "prop_id",
        "legacy_listings": "address",
    }
    tables = {}
    for name in TABLE_SCHEMAS:
        rows = pq.read_table(source / f"{name}.parquet")
        duplicates = rows.take(rng.integers(0, rows.num_rows, rows.num_rows // 10))
        rows = pa.concat_tables(
            [
                rows,
                duplicates,
                pa.Table.from_pylist(extra_rows.get(name, []), rows.schema),
            ]
        )
        required_cols = (
            NON_NULL_COLUMNS
            if name in {*hot_keys, "geocodes"}
            else {*NON_NULL_COLUMNS, "url", "source_file"}
        )
        for col_index, column in enumerate(rows.column_names):
            values = rows[column]
            if column in {"row_no", "line_id", "fetch_id", "hit_id"}:
                values = pa.array(np.arange(rows.num_rows) * 3 - 50)
            elif column == hot_keys.get(name):
                values = pc.if_else(
                    rng.random(rows.num_rows) < 0.3, pc.min(values), values
                )
            if column not in required_cols and name != "sentiment_lexicon":
                values = pc.if_else(
                    rng.random(rows.num_rows) < 0.04,
                    pa.scalar(None, values.type),
                    values,
                )
            rows = rows.set_column(col_index, column, values)
        tables[name] = rows.take(rng.permutation(rows.num_rows))
    return write_snapshot(folder, tables)
