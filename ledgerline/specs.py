"""Dataset specifications: columns, keys, ownership and sync policy.

Each worklist is described once by a frozen ``DatasetSpec``.  Every operator
reads what it needs from the spec, so the three worklists share one set of
DataFrame operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = "string"
DATE = "date"
MONEY = "decimal(10,2)"

# Collation under which test keys compare: letter case and accents ignored,
# every other difference (trailing spaces included) counts.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    owner: str  # "key", "source" or "staff"

    @property
    def spark_type(self) -> T.DataType:
        return T._parse_datatype_string(self.dtype)


def _cols(spec: list[tuple[str, str, str]]) -> tuple[Column, ...]:
    return tuple(Column(n, t, o) for n, t, o in spec)


@dataclass(frozen=True)
class DatasetSpec:
    """How one worklist is stored, keyed and reconciled.

    ``refreshed`` lists the master columns a matched snapshot row overwrites;
    ``respelled`` the key parts whose stored spelling follows the snapshot
    when keys compare under a collation.  ``new_row_annotations`` is
    ``"staged"`` when an inserted row keeps the note and action date of the
    file, ``"blank"`` when it starts with ``''`` and NULL.
    """

    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    collation: str | None
    refreshed: tuple[str, ...]
    respelled: tuple[str, ...]
    new_row_annotations: str
    customer: str
    file_prefix: str
    file_suffix: str

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def dtype(self, name: str) -> str:
        return next(c.dtype for c in self.columns if c.name == name)

    @property
    def staff(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns if c.owner == "staff")

    @property
    def overwritten(self) -> tuple[str, ...]:
        """Columns a matched row takes from the snapshot, in table order."""
        return tuple(c for c in self.names if c in self.refreshed or c in self.respelled)


INVOICES = DatasetSpec(
    name="invoices",
    columns=_cols([
        ("invoice", STRING, "key"),
        ("due_date", STRING, "source"),
        ("note", STRING, "staff"),
        ("action_date", DATE, "staff"),
        ("customer_name", STRING, "source"),
        ("service_location", STRING, "source"),
        ("rows", STRING, "source"),
        ("customer_email", STRING, "source"),
        ("po_number", STRING, "source"),
        ("phone_1", STRING, "source"),
        ("phone_2", STRING, "source"),
        ("total_amount", MONEY, "source"),
        ("customer_address", STRING, "source"),
        ("service_location_contact", STRING, "source"),
        ("service_location_phone", STRING, "source"),
        ("parent_customer_name", STRING, "source"),
        ("parent_customer_phone", STRING, "source"),
        ("parent_customer_address", STRING, "source"),
    ]),
    key=("invoice",),
    collation=None,
    refreshed=(
        "due_date", "customer_name", "service_location", "rows", "customer_email",
        "po_number", "phone_1", "phone_2", "total_amount", "customer_address",
        "service_location_contact", "service_location_phone", "parent_customer_name",
        "parent_customer_phone", "parent_customer_address",
    ),
    respelled=(),
    new_row_annotations="staged",
    customer="customer_name",
    file_prefix="past",
    file_suffix=".xlsx",
)

# The six columns of the original one-shot invoice upload.
LEGACY_INVOICE_COLUMNS = (
    "invoice", "due_date", "note", "action_date", "customer_name", "service_location",
)

QUOTES = DatasetSpec(
    name="quotes",
    columns=_cols([
        ("quote", STRING, "key"),
        ("name", STRING, "source"),
        ("note", STRING, "staff"),
        ("action_date", DATE, "staff"),
        ("total_amount", MONEY, "source"),
    ]),
    key=("quote",),
    collation=None,
    refreshed=(),
    respelled=(),
    new_row_annotations="blank",
    customer="name",
    file_prefix="quote",
    file_suffix=".csv",
)

TESTS = DatasetSpec(
    name="tests",
    columns=_cols([
        ("parent_customer", STRING, "source"),
        ("customer", STRING, "source"),
        ("note", STRING, "staff"),
        ("action_date", DATE, "staff"),
        ("customer_phone", STRING, "source"),
        ("customer_email", STRING, "source"),
        ("customer_address_line_1", STRING, "key"),
        ("customer_address_line_2", STRING, "source"),
        ("customer_city", STRING, "source"),
        ("customer_state", STRING, "source"),
        ("customer_zip", STRING, "source"),
        ("serial", STRING, "key"),
        ("syncta_id", STRING, "source"),
        ("containment", STRING, "source"),
        ("last_tested_on", DATE, "source"),
        ("next_test_due", DATE, "source"),
        ("assembly_status", STRING, "source"),
        ("assembly_type", STRING, "source"),
        ("assembly_manufacturer", STRING, "source"),
        ("assembly_model", STRING, "source"),
        ("assembly_size", STRING, "source"),
        ("assembly_location", STRING, "key"),
        ("install_date", DATE, "source"),
        ("testing_frequency", STRING, "source"),
        ("notification_frequency", STRING, "source"),
        ("last_notified_at", DATE, "source"),
        ("notification_month", STRING, "source"),
        ("price", MONEY, "source"),
        ("test_yearly", STRING, "source"),
        ("water_purveyor", STRING, "source"),
        ("service_location_name", STRING, "source"),
        ("service_location_phone", STRING, "source"),
        ("service_location_email", STRING, "source"),
        ("service_location_address_line_1", STRING, "source"),
        ("service_location_address_line_2", STRING, "source"),
        ("service_location_city", STRING, "source"),
        ("service_location_state", STRING, "source"),
        ("service_location_zip", STRING, "source"),
    ]),
    key=("customer_address_line_1", "serial", "assembly_location"),
    collation=CASE_ACCENT_INSENSITIVE,
    refreshed=(),  # filled below: every source column
    respelled=("customer_address_line_1", "assembly_location"),
    new_row_annotations="blank",
    customer="customer",
    file_prefix="upcoming",
    file_suffix=".xlsx",
)
object.__setattr__(
    TESTS, "refreshed", tuple(c.name for c in TESTS.columns if c.owner == "source")
)

SPECS = {s.name: s for s in (INVOICES, QUOTES, TESTS)}

# Key parts of a test row in the order used for display keys.
TEST_KEY_DISPLAY_ORDER = ("customer_address_line_1", "serial", "assembly_location")
