"""Integrity constraints for the retail chain's tables."""

from datetime import date

from tillworks.model.schemas import DRY, FILLED, PRODUCT_KEY, TABLES_WITH_DUPLICATES
from tillworks.operators.rules import (
    Check,
    ForeignKey,
    GroupCap,
    OnDelete,
    Required,
    Rule,
    Unique,
)

# The default as-of date for jobs. A fixed date keeps results reproducible.
BUSINESS_DATE = date(2026, 6, 9)

CUSTOMERS_PER_STORE_CAP = GroupCap(
    "customers_per_store", ("store_id",), 1000, admit_by=("customer_id",)
)
INGREDIENTS_PER_FILLING_CAP = GroupCap("ingredients_per_filling", ("filling_id",), 6)

UNIQUE_CUSTOMER_ADDRESS = Unique("customer_address", ("address_id",))
ADDRESS_STREET_FK = ForeignKey(("street_id",), "streets", OnDelete.RESTRICT)
LISTING_PRODUCT_FK = ForeignKey(PRODUCT_KEY, "products", OnDelete.CASCADE)
CUSTOMER_FAVORITE_FK = ForeignKey(
    ("store_id", "favorite_code"),
    "products",
    OnDelete.SET_NULL,
    parent_columns=PRODUCT_KEY,
    cleared=("favorite_code",),
)

# Load-time rules for the filled subtype. `filling_id` and `avg_daily_kg` do not apply to the dry subtype.
_IS_FILLED = f"subtype = '{FILLED}'"
FILLED_COMPLETENESS_RULES = (
    Required("filling_id", _IS_FILLED),
    Required("avg_daily_kg", _IS_FILLED),
)
FILLED_VALIDITY_RULES = (
    ForeignKey(("filling_id",), "recipe_lines", only_where=_IS_FILLED),
    Check("avg_daily_kg", "avg_daily_kg >= 0", _IS_FILLED),
)

# Districts, fillings and ingredients have no extract of their own. Each id must map to one name, and
# each name to one id.
EMBEDDED_ENTITY_RULES = {
    "streets": (
        Required("postal_code"),
        Unique("district", ("district_id",), per=("district_name", "postal_code")),
        Unique("district_name", ("district_name",), per=("district_id",)),
    ),
    "recipe_lines": (
        Unique("filling", ("filling_id",), per=("filling_name",)),
        Unique("filling_name", ("filling_name",), per=("filling_id",)),
        Unique("ingredient", ("ingredient_id",), per=("ingredient_name",)),
        Unique("ingredient_name", ("ingredient_name",), per=("ingredient_id",)),
    ),
}

PRIMARY_KEYS = {
    "streets": Unique("street", ("street_id",), primary=True),
    "addresses": Unique("address", ("address_id",), primary=True),
    "stores": Unique("store", ("store_id",), primary=True),
    "recipe_lines": Unique(
        "recipe_line", ("filling_id", "ingredient_id"), primary=True
    ),
    "products": Unique("product", PRODUCT_KEY, primary=True),
    "product_subtypes": Unique("listing", (*PRODUCT_KEY, "subtype"), primary=True),
    "store_customers": Unique("customer", ("customer_id",), primary=True),
    "purchases": Unique("purchase", ("purchase_id",), primary=True),
    "purchase_lines": Unique("line", ("purchase_id", *PRODUCT_KEY), primary=True),
}

# Primary keys that the source systems already enforce.
SOURCE_ENFORCED_KEYS = frozenset(
    key for table, key in PRIMARY_KEYS.items() if table not in TABLES_WITH_DUPLICATES
)

# Maximum length in characters of each text column, across all tables.
TEXT_LIMITS = {
    "district_name": 80,
    "postal_code": 10,
    "street_name": 120,
    "store_id": 20,
    "email": 150,
    "phone": 30,
    "product_code": 20,
    "product_name": 100,
    "kind": 1,
    "filling_name": 100,
    "ingredient_name": 100,
    "first_name": 80,
    "last_name": 80,
    "document_no": 20,
    "favorite_code": 20,
}


def build_constraints(as_of: date = BUSINESS_DATE) -> dict[str, list[Rule]]:
    """Build the rules for each table. Dates after `as_of` are treated as future dates."""

    def require_not_null(*columns: str) -> list[Rule]:
        return [Required(column) for column in columns]

    def require_positive(column: str) -> Rule:
        return Check(column, f"{column} > 0")

    def require_not_in_future(column: str) -> Rule:
        return Check(column, f"CAST({column} AS DATE) <= DATE '{as_of.isoformat()}'")

    address_fk = ForeignKey(("address_id",), "addresses", OnDelete.RESTRICT)
    store_fk = ForeignKey(("store_id",), "stores", OnDelete.CASCADE)
    rules = {
        "streets": [
            *require_not_null("street_name", "district_id", "district_name"),
            Unique("street_name", ("district_id", "street_name")),
        ],
        "addresses": [
            *require_not_null("street_id", "door_number"),
            require_positive("door_number"),
            ADDRESS_STREET_FK,
        ],
        "stores": [
            *require_not_null("address_id", "email", "phone", "opened_on"),
            require_not_in_future("opened_on"),
            Unique("store_address", ("address_id",)),
            Unique("store_email", ("email",)),
            address_fk,
        ],
        "recipe_lines": [
            *require_not_null("filling_name", "ingredient_name", "quantity_kg"),
            require_positive("quantity_kg"),
            INGREDIENTS_PER_FILLING_CAP,
        ],
        "products": [
            *require_not_null("product_name", "price_per_kg", "kind"),
            require_positive("price_per_kg"),
            Check("kind", f"kind IN ('{DRY}', '{FILLED}')"),
            store_fk,
        ],
        "product_subtypes": [
            Check("avg_daily_kg", "avg_daily_kg >= 0"),
            LISTING_PRODUCT_FK,
            ForeignKey(("filling_id",), "recipe_lines"),
        ],
        "store_customers": [
            *require_not_null(
                "store_id",
                "address_id",
                "first_name",
                "last_name",
                "document_no",
                "email",
            ),
            require_not_in_future("birth_date"),
            UNIQUE_CUSTOMER_ADDRESS,
            Unique("customer_document", ("store_id", "document_no")),
            store_fk,
            address_fk,
            CUSTOMER_FAVORITE_FK,
            CUSTOMERS_PER_STORE_CAP,
        ],
        "purchases": [
            *require_not_null("customer_id", "purchased_at"),
            require_not_in_future("purchased_at"),
            ForeignKey(("customer_id",), "store_customers", OnDelete.CASCADE),
        ],
        "purchase_lines": [
            *require_not_null(
                "purchase_id", "store_id", "product_code", "quantity_kg", "unit_price"
            ),
            require_positive("quantity_kg"),
            require_positive("unit_price"),
            ForeignKey(("purchase_id",), "purchases", OnDelete.CASCADE),
            ForeignKey(PRODUCT_KEY, "products"),
        ],
    }
    return {
        table: [PRIMARY_KEYS[table], *table_rules]
        for table, table_rules in rules.items()
    }
