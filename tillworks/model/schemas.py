"""Explicit schemas for all tables. Schemas are never inferred from files."""

SCHEMAS = {
    "streets": """
        street_id bigint, street_name string, district_id bigint, district_name string, postal_code string
    """,
    "addresses": "address_id bigint, street_id bigint, door_number int",
    "stores": "store_id string, address_id bigint, email string, phone string, opened_on date",
    "recipe_lines": """
        filling_id bigint, ingredient_id bigint, filling_name string, ingredient_name string,
        quantity_kg decimal(10,3)
    """,
    "products": """
        store_id string, product_code string, product_name string, price_per_kg decimal(10,2), kind string
    """,
    "product_subtypes": """
        store_id string, product_code string, subtype string, filling_id bigint, avg_daily_kg decimal(10,2)
    """,
    "store_customers": """
        customer_id bigint, store_id string, address_id bigint, first_name string, last_name string,
        document_no string, birth_date date, email string, phone string, favorite_code string
    """,
    "purchases": """
        purchase_id bigint, customer_id bigint, purchased_at timestamp_ntz, received_at timestamp_ntz
    """,
    "purchase_lines": """
        purchase_id bigint, store_id string, product_code string, quantity_kg decimal(10,3),
        unit_price decimal(10,2)
    """,
    "customer_docs": """
        doc_id bigint, store_id string, first_name string, last_name string, document_no string,
        email string, phone string, birth_date string,
        address struct<street_name: string, door_number: int, district_name: string, postal_code: string>,
        favorite_code string
    """,
    "product_docs": """
        doc_id bigint, store_id string, product_code string, product_name string, price_per_kg double,
        kind string,
        filling struct<
            filling_name: string, ingredients: array<struct<ingredient_name: string, quantity_kg: double>>
        >
    """,
    "kv_commands": """
        seq bigint, issued_at timestamp_ntz, entry_key string, op string, field_name string,
        payload string, ttl_seconds int
    """,
}

CATALOG_TABLES = (
    "streets",
    "addresses",
    "stores",
    "recipe_lines",
    "products",
    "product_subtypes",
)
SALES_TABLES = ("store_customers", "purchases", "purchase_lines")
RELATIONAL_TABLES = CATALOG_TABLES + SALES_TABLES
COLLECTIONS = ("customer_docs", "product_docs")
# An additional table in a loaded database that tracks the `next_id` for each `column_name`.
ID_COUNTERS = "id_counters"

# Point-of-sale extracts whose rows may be delivered more than once.
TABLES_WITH_DUPLICATES = ("purchases", "purchase_lines")

# Product codes are only unique within a store, so products have a composite key.
PRODUCT_KEY = ("store_id", "product_code")
# The join key between customer documents and customer rows.
PERSON_KEY = ("store_id", "document_no")
# A customer's favourite references a product in the customer's own store.
FAVORITE_TO_PRODUCT = {"store_id": "store_id", "favorite_code": "product_code"}

# The values of products.kind and product_subtypes.subtype.
DRY = "S"
FILLED = "R"
