"""Generate synthetic product and customer documents for existing stores."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.draws import RowRandom
from tillworks.functions.text import email_address
from tillworks.model.constraints import BUSINESS_DATE
from tillworks.model.schemas import DRY, FILLED
from tillworks.operators.joins import union_tagged
from tillworks.operators.profiling import row_counts
from tillworks.operators.ranking import with_row_number
from tillworks.plans.loads.exchange import ExportRowCountMismatch
from tillworks.plans.synthetic.dataset import (
    DOOR_NUMBER_RANGE,
    DRY_NAMES,
    FILLED_NAMES,
    FIRST_NAMES,
    LAST_NAMES,
)
from tillworks.plans.synthetic.sales import SEED
from tillworks.runtime.scratch import materialize
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_table, select_tables

# Distribution parameters for the documents. Ranges are inclusive.
NAMES_PER_KIND = 5
DRY_PRICE_RANGE = (Decimal("2500.00"), Decimal("4500.00"))
FILLED_PRICE_RANGE = (Decimal("5000.00"), Decimal("8500.00"))
DOCUMENT_NUMBER_RANGE = (10_000_000, 99_999_999)
AGE_RANGE = (18, 90)
OPTIONAL_FIELD_FILL_RATES = {"phone": 0.5, "birth_date": 0.3, "favorite_code": 0.7}

# Fictional recipes (ingredient quantities in kg) and locations.
RECIPES = {
    "Orchard": {"Pumpkin": 0.6, "Sage": 0.02, "Butter": 0.08},
    "Dairy": {"Curd": 0.7},
    "Woodland": {
        "Mushroom": 0.45,
        "Leek": 0.15,
        "Walnut": 0.05,
        "Cream": 0.1,
        "Thyme": 0.01,
        "Salt": 0.005,
    },
    "Harbour": {"Hake": 0.5, "Potato": 0.2, "Lemon": 0.03, "Parsley": 0.02},
}
POSTAL_CODES = {
    "Altamira Vieja": "0412",
    "Corvalle": "0735",
    "Los Tilos": "1108",
    "Puerto Nadal": "1463",
}
STREET_NAMES = (
    "Avenida Lumbre",
    "Calle del Molino",
    "Camino Serval",
    "Pasaje Olmeda",
    "Ronda Brisal",
)


def generate_documents(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    per_store: int = 20,
    seed: int = SEED,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Generate and export both document collections, each averaging `per_store` documents per store.

    Values are derived from a hash of the seed and document ID, so they do not depend on input order or
    partitioning. Returns the union of the written documents, tagged with a `collection` column.
    """
    stores = materialize(
        with_row_number(
            open_table(spark, data, "stores").select("store_id"), ["store_id"]
        )
    )
    store_count = stores.count()
    doc_count = per_store * store_count
    if doc_count > DOCUMENT_NUMBER_RANGE[1] - DOCUMENT_NUMBER_RANGE[0] + 1:
        raise ValueError(
            f"There are not {doc_count} different identity numbers of eight digits."
        )

    def assign_stores(collection: str) -> DataFrame:
        store_no = RowRandom(seed, "doc_id").integer(
            f"store of {collection}", 1, store_count
        )
        return (
            spark.range(1, doc_count + 1)
            .toDF("doc_id")
            .withColumn("place", store_no)
            .join(stores, "place")
            .drop("place")
        )

    draft = Destination(spark, output_dir).draft()
    products = draft.write(
        "product_docs", _products(assign_stores("product"), seed), export=True
    )
    product_codes = products.agg(F.sort_array(F.collect_set("product_code"))).first()[0]
    draft.write(
        "customer_docs",
        _generate_customers(assign_stores("customer"), product_codes, seed, as_of),
        export=True,
    )

    collection_names = ["product_docs", "customer_docs"]
    if (
        mismatches := row_counts(select_tables(draft, collection_names))
        .where(F.col("row_count") != doc_count)
        .collect()
    ):
        raise ExportRowCountMismatch(
            f"Expected {doc_count} documents: {dict(mismatches)}"
        )
    return union_tagged(select_tables(draft.publish(), collection_names), "collection")


def _products(df: DataFrame, seed: int) -> DataFrame:
    rng = RowRandom(seed, "doc_id")
    is_filled = rng.chance("filled", 0.5)
    name_index = rng.integer("name", 0, NAMES_PER_KIND - 1)
    recipe_index = rng.integer("recipe", 0, len(RECIPES) - 1)

    def choose_by_kind(dry_value: Column | str, filled_value: Column | str) -> Column:
        return F.when(is_filled, filled_value).otherwise(dry_value)

    filled_code = F.format_string(
        "F-%02d", name_index * len(RECIPES) + recipe_index + 1
    )
    price = choose_by_kind(
        rng.decimal("price", *DRY_PRICE_RANGE),
        rng.decimal("price", *FILLED_PRICE_RANGE),
    )
    return df.withColumns(
        {
            "product_code": choose_by_kind(
                F.format_string("D-%02d", name_index + 1), filled_code
            ),
            "product_name": choose_by_kind(
                F.lit(list(DRY_NAMES)), F.lit(list(FILLED_NAMES))
            )[name_index],
            "price_per_kg": price.cast("double"),
            "kind": choose_by_kind(DRY, FILLED),
            "filling": F.when(
                is_filled, F.array(*map(_build_filling_struct, RECIPES))[recipe_index]
            ),
        }
    )


def _build_filling_struct(name: str) -> Column:
    ingredients = [
        F.struct(
            F.lit(ingredient).alias("ingredient_name"),
            F.lit(quantity_kg).alias("quantity_kg"),
        )
        for ingredient, quantity_kg in RECIPES[name].items()
    ]
    return F.struct(
        F.lit(name).alias("filling_name"), F.array(*ingredients).alias("ingredients")
    )


def _generate_customers(
    df: DataFrame, product_codes: list[str], seed: int, as_of: date
) -> DataFrame:
    rng = RowRandom(seed, "doc_id")
    first_name = rng.choice("first name", FIRST_NAMES)
    last_name = rng.choice("last name", LAST_NAMES)
    # A one-day margin on each bound keeps ages in range regardless of leap years.
    latest, earliest = (
        as_of - timedelta(days=round(age * 365.25) + margin)
        for age, margin in zip(AGE_RANGE, (1, -1))
    )
    optional_cols = {
        "phone": F.format_string("555-%07d", rng.integer("phone", 0, 9_999_999)),
        "birth_date": rng.day("birth", earliest, latest).cast("string"),
        "favorite_code": rng.choice("favorite", product_codes).cast("string"),
    }
    nullable_cols = {
        name: F.when(rng.chance(f"has {name}", OPTIONAL_FIELD_FILL_RATES[name]), value)
        for name, value in optional_cols.items()
    }
    address = F.struct(
        rng.choice("street", STREET_NAMES).alias("street_name"),
        rng.integer("door", *DOOR_NUMBER_RANGE).cast("int").alias("door_number"),
        rng.choice("district", list(POSTAL_CODES)).alias("district_name"),
        rng.choice("district", list(POSTAL_CODES.values())).alias("postal_code"),
    )
    return df.withColumns(
        {
            "first_name": first_name,
            "last_name": last_name,
            "document_no": RowRandom(seed)
            .unique_integer("document", "doc_id", *DOCUMENT_NUMBER_RANGE)
            .cast("string"),
            "email": email_address([first_name, last_name], ["doc_id"], "mail.example"),
            "phone": nullable_cols["phone"],
            "birth_date": nullable_cols["birth_date"],
            "address": address,
            "favorite_code": nullable_cols["favorite_code"],
        }
    )
