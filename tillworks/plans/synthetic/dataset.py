"""Generate a complete synthetic store chain that satisfies all constraints and data quality checks.

IDs are derived from a row's index within its store, and product attributes from the product number. Each
table can therefore be generated independently, and purchases and purchase lines need no join or shuffle.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.draws import RowRandom
from tillworks.functions.text import email_address
from tillworks.functions.times import add_seconds
from tillworks.model.constraints import BUSINESS_DATE, build_constraints
from tillworks.model.schemas import DRY, FILLED
from tillworks.operators.integrity import filter_valid_rows
from tillworks.operators.profiling import row_counts
from tillworks.operators.sampling import SamplingPool, fan_out
from tillworks.plans.synthetic import sales
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_tables, select_tables

# Distribution parameters for stores and products. Ranges are inclusive.
DOOR_NUMBER_RANGE = (1, 9500)
OPENING_DATE_RANGE = (date(2005, 1, 1), date(2024, 12, 31))
PRODUCTS_PER_STORE = (18, 32)
FILLED_PRODUCT_SHARE = 0.45
DRY_PRICE_RANGE = (Decimal("1500.00"), Decimal("4000.00"))
FILLED_PRICE_RANGE = (Decimal("4000.00"), Decimal("9000.00"))
DAILY_KG_RANGE = (Decimal("5.00"), Decimal("120.00"))
LINE_KG_RANGE = (Decimal("0.250"), Decimal("5.000"))
DELIVERY_SECONDS_RANGE = (1, 300)
# Minimum store counts for the first districts, so that at least one district has several stores to compare.
STORE_QUOTAS = (3, 2)

# Fictional product and customer names.
DRY_NAMES = (
    "Anellotti",
    "Corvelle",
    "Fiocchini",
    "Lunette",
    "Nastrelli",
    "Ondine",
    "Spirelle",
    "Trecciole",
)
FILLED_NAMES = (
    "Borselli",
    "Cuscinotti",
    "Fagottelle",
    "Panciutelli",
    "Scrignetti",
    "Tondarelli",
)
FIRST_NAMES = (
    "Alveria",
    "Bronel",
    "Celisa",
    "Dorian Tel",
    "Elvane",
    "Ferrán",
    "Isolda",
    "Nerio",
    "Talía",
)
LAST_NAMES = (
    "Arquenza",
    "Belmonar",
    "Del Orvo",
    "Esquivane",
    "Lurañez",
    "Montevel",
    "Quirosa",
    "Valderán",
)

# Reserved ID range sizes: per store for its address and customers, and per customer for purchases.
IDS_PER_STORE = 1000
IDS_PER_CUSTOMER = len(sales.PURCHASE_COUNT_WEIGHTS)
# Each store yields about 4,500 purchase lines, so this keeps a task's output near 9 million rows.
STORES_PER_TASK = 2000


def generate_dataset(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    stores: int | None = None,
    seed: int = sales.SEED,
    as_of: date = BUSINESS_DATE,
    file_format: str = "parquet",
) -> DataFrame:
    """Generate and publish all nine tables for a chain of any size, and return their row counts.

    The valid streets and recipes in `data` are used as reference tables. If `stores` is omitted, the chain
    is sized to roughly match the customer count in `data`, so it can substitute for it at the same scale.
    """
    tables = open_tables(spark, data)
    if stores is None:
        if "store_customers" not in tables:
            raise ValueError(
                "Give the number of `stores`: there are no customers to take the size from."
            )
        stores = max(
            1,
            round(
                tables["store_customers"].count() * 2 / sum(sales.CUSTOMERS_PER_STORE)
            ),
        )
    constraints = build_constraints(as_of)
    reference_tables = {
        name: filter_valid_rows(tables[name], constraints[name], {})
        for name in ("streets", "recipe_lines")
    }

    draft = Destination(spark, output_dir).draft()
    draft.write_all(reference_tables, file_format)
    num_partitions = max(
        min(stores, spark.sparkContext.defaultParallelism),
        math.ceil(stores / STORES_PER_TASK),
    )
    generated_tables = SyntheticStoreChain(
        spark, stores, seed, as_of, num_partitions
    ).tables(draft)
    draft.write_all(generated_tables, file_format)
    return row_counts(
        select_tables(draft.publish(), [*reference_tables, *generated_tables])
    )


@dataclass(frozen=True)
class SyntheticStoreChain:
    """Table generator for a chain of `store_count` stores, distributed across `tasks` partitions."""

    spark: SparkSession
    store_count: int
    seed: int
    as_of: date
    tasks: int

    def tables(self, reference_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Build the seven synthetic tables from validated `streets` and `recipe_lines`."""
        streets = reference_tables["streets"]
        recipes = reference_tables["recipe_lines"]
        if streets.isEmpty() or recipes.isEmpty():
            raise ValueError(
                "Generating a chain takes at least one valid street and one valid recipe"
            )
        return {
            "purchase_lines": self._purchase_lines(),
            "purchases": self._purchases(),
            "store_customers": self._store_customers(),
            "addresses": self._addresses(streets),
            "stores": self._stores(),
            "products": self._products(),
            "product_subtypes": self._product_subtypes(recipes),
        }

    def _addresses(self, streets: DataFrame) -> DataFrame:
        address_ids = (
            self._each_store()
            .select("address_id")
            .union(self._each_customer().select("address_id"))
        )
        rng = RowRandom(self.seed, "address_id")
        districts = streets.select("district_id").distinct()
        first_districts = districts.orderBy("district_id").take(len(STORE_QUOTAS))
        quota_district_ids = [
            row.district_id
            for row, n in zip(first_districts, STORE_QUOTAS)
            for _ in range(n)
        ]
        district_overrides = [
            F.when(F.col("address_id") == store_no * IDS_PER_STORE, district_id)
            for store_no, district_id in enumerate(quota_district_ids, 1)
        ]
        with_district = SamplingPool(districts, [], "district_id").draw(
            address_ids, rng
        )
        with_district = with_district.withColumn(
            "district_id", F.coalesce(*district_overrides, "district_id")
        )
        with_street = SamplingPool(streets, ["district_id"], "street_id").draw(
            with_district, rng
        )
        door_number = rng.integer("door", *DOOR_NUMBER_RANGE).cast("int")
        return with_street.select(
            "address_id", "street_id", door_number.alias("door_number")
        )

    def _stores(self) -> DataFrame:
        return self._each_store().select(
            "store_id",
            "address_id",
            email_address([F.lit("store")], ["store_no"], "chain.example").alias(
                "email"
            ),
            _generate_phone_number(RowRandom(self.seed, "store_id")).alias("phone"),
            "opened_on",
        )

    def _products(self) -> DataFrame:
        rng = self._product_draws()
        filled_name = F.when(self._is_filled(), rng.choice("name", FILLED_NAMES))
        return self._each_product().select(
            "store_id",
            "product_code",
            filled_name.otherwise(rng.choice("name", DRY_NAMES)).alias("product_name"),
            self._price().alias("price_per_kg"),
            "kind",
        )

    def _product_subtypes(self, recipes: DataFrame) -> DataFrame:
        rng = self._product_draws()
        is_filled = F.col("kind") == FILLED
        fillings = recipes.select("filling_id").distinct()
        products = SamplingPool(fillings, [], "filling_id").draw(
            self._each_product(), rng, is_filled.cast("int")
        )
        return products.select(
            "store_id",
            "product_code",
            F.col("kind").alias("subtype"),
            "filling_id",
            F.when(is_filled, rng.decimal("daily kilos", *DAILY_KG_RANGE)).alias(
                "avg_daily_kg"
            ),
        )

    def _store_customers(self) -> DataFrame:
        rng = sales.create_customer_sampler(self.seed)
        first_name = rng.choice("first name", FIRST_NAMES)
        last_name = rng.choice("last name", LAST_NAMES)
        favorite_code = _format_product_code(
            rng.integer("favorite", 1, F.col("product_count"))
        )
        return self._each_customer().select(
            "customer_id",
            "store_id",
            "address_id",
            first_name.alias("first_name"),
            last_name.alias("last_name"),
            *sales.generate_personal_details(self.seed),
            email_address(
                [first_name, last_name], ["customer_id"], "mail.example"
            ).alias("email"),
            _generate_phone_number(rng).alias("phone"),
            F.when(
                rng.chance("has favorite", sales.SHARE_WITH_FAVORITE), favorite_code
            ).alias("favorite_code"),
        )

    def _purchases(self) -> DataFrame:
        delay = RowRandom(self.seed, "purchase_id").integer(
            "delivery", *DELIVERY_SECONDS_RANGE
        )
        received_at = add_seconds("purchased_at", delay).alias("received_at")
        return self._each_purchase().select(
            "purchase_id", "customer_id", "purchased_at", received_at
        )

    def _purchase_lines(self) -> DataFrame:
        rng = RowRandom(self.seed, "purchase_id")
        basket_size = rng.integer("basket size", *sales.PRODUCTS_PER_PURCHASE)
        basket = rng.distinct_positions("basket", basket_size, F.col("product_count"))
        quantity_kg = RowRandom(self.seed, "purchase_id", "product_no").decimal(
            "kilos", *LINE_KG_RANGE
        )
        lines = self._each_purchase().withColumn("product_no", F.explode(basket))
        return lines.select(
            "purchase_id",
            "store_id",
            _format_product_code(F.col("product_no")).alias("product_code"),
            quantity_kg.alias("quantity_kg"),
            self._price().alias("unit_price"),
        )

    def _each_store(self) -> DataFrame:
        rng = RowRandom(self.seed, "id")
        start_date, end_date = (min(day, self.as_of) for day in OPENING_DATE_RANGE)
        return self.spark.range(1, self.store_count + 1, 1, self.tasks).select(
            F.col("id").alias("store_no"),
            F.format_string("ST-%07d", "id").alias("store_id"),
            (F.col("id") * IDS_PER_STORE).alias("address_id"),
            rng.day("opening", start_date, end_date).alias("opened_on"),
            rng.integer("products", *PRODUCTS_PER_STORE).alias("product_count"),
        )

    def _each_product(self) -> DataFrame:
        kind = F.when(self._is_filled(), FILLED).otherwise(DRY)
        products = fan_out(self._each_store(), F.col("product_count"), "product_no")
        return products.withColumns(
            {"product_code": _format_product_code(F.col("product_no")), "kind": kind}
        )

    def _each_customer(self) -> DataFrame:
        customer_id = F.col("address_id") + F.col("customer_no")
        customers = sales.explode_customers(self._each_store(), self.seed)
        return customers.withColumns(
            {"customer_id": customer_id, "address_id": customer_id}
        )

    def _each_purchase(self) -> DataFrame:
        purchases = sales.explode_purchases(
            self._each_customer(), self.seed, self.as_of
        )
        purchase_id = F.col("customer_id") * IDS_PER_CUSTOMER + F.col("purchase_no")
        return purchases.withColumn("purchase_id", purchase_id)

    def _product_draws(self) -> RowRandom:
        return RowRandom(self.seed, "store_no", F.col("product_no").cast("bigint"))

    def _is_filled(self) -> Column:
        return self._product_draws().chance("filled", FILLED_PRODUCT_SHARE)

    def _price(self) -> Column:
        rng = self._product_draws()
        filled_price = F.when(
            self._is_filled(), rng.decimal("price", *FILLED_PRICE_RANGE)
        )
        return filled_price.otherwise(rng.decimal("price", *DRY_PRICE_RANGE))


def _format_product_code(product_no: Column) -> Column:
    return F.concat(F.lit("N"), F.lpad(product_no.cast("string"), 3, "0"))


def _generate_phone_number(rng: RowRandom) -> Column:
    return F.concat(
        F.lit("+00 555 "), rng.integer("phone", 100_000, 999_999).cast("string")
    )
