"""Declared schemas and constraints of the circulation tables.

Every table is read with an explicit schema, never inferred.  Each spec also
records the table's primary key, the declared character limits of its string
columns (the VARCHAR sizes of the source system) and the columns it declares
NOT NULL.  The constraint checks, the loaders and the change jobs all take
their rules from here, so the rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
DBL = T.DoubleType()
TS = T.TimestampType()

# Money amounts of fines: NUMERIC(6,2), at most 9999.99.
FINE_AMOUNT = T.DecimalType(6, 2)
# Sums of fine amounts keep two places and leave room for large totals.
AMOUNT_SUM = T.DecimalType(16, 2)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    limits: dict[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def string_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.StringType)]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared character limits (VARCHAR(n)) of the string columns.  Ids are 15,
# ISBNs 30, titles, names, addresses, authors and publishers 60, short
# descriptive fields 30 and the yes/no status 3.
ID_LIMIT = 15
ISBN_LIMIT = 30

BRANCH = TableSpec(
    "branch",
    _struct(("branch_id", S), ("manager_id", S), ("branch_address", S), ("contact_no", S)),
    key="branch_id",
    limits={"branch_id": 15, "manager_id": 15, "branch_address": 30, "contact_no": 30},
    required=("branch_id",),
)

EMPLOYEES = TableSpec(
    "employees",
    _struct(("emp_id", S), ("emp_name", S), ("position", S), ("salary", DBL), ("branch_id", S)),
    key="emp_id",
    limits={"emp_id": 15, "emp_name": 30, "position": 30, "branch_id": 15},
    required=("emp_id",),
)

BOOKS = TableSpec(
    "books",
    _struct(
        ("isbn", S), ("book_title", S), ("category", S), ("rental_price", DBL),
        ("status", S), ("author", S), ("publisher", S),
    ),
    key="isbn",
    limits={"isbn": 30, "book_title": 60, "category": 30, "status": 3, "author": 60, "publisher": 60},
    required=("isbn",),
)

MEMBERS = TableSpec(
    "members",
    _struct(("member_id", S), ("member_name", S), ("member_address", S), ("reg_date", D)),
    key="member_id",
    limits={"member_id": 15, "member_name": 60, "member_address": 60},
    required=("member_id",),
)

ISSUED_STATUS = TableSpec(
    "issued_status",
    _struct(
        ("issued_id", S), ("issued_member_id", S), ("issued_book_name", S),
        ("issued_date", D), ("issued_book_isbn", S), ("issued_emp_id", S),
    ),
    key="issued_id",
    limits={
        "issued_id": 15, "issued_member_id": 15, "issued_book_name": 60,
        "issued_book_isbn": 30, "issued_emp_id": 15,
    },
    required=("issued_id",),
)

RETURN_STATUS = TableSpec(
    "return_status",
    _struct(
        ("return_id", S), ("issued_id", S), ("return_book_name", S),
        ("return_date", D), ("return_book_isbn", S),
    ),
    key="return_id",
    limits={"return_id": 15, "issued_id": 15, "return_book_name": 60, "return_book_isbn": 30},
    required=("return_id",),
)

FINES = TableSpec(
    "fines",
    T.StructType([
        T.StructField("fine_id", T.LongType(), True),
        T.StructField("issued_id", S, True),
        T.StructField("fine_date", D, True),
        T.StructField("fine_amount", FINE_AMOUNT, True),
        T.StructField("is_paid", T.BooleanType(), True),
    ]),
    key="fine_id",
    limits={"issued_id": 15},
    required=("fine_id", "issued_id", "fine_date", "fine_amount"),
)

CHECKOUT_REQUESTS = TableSpec(
    "checkout_requests",
    _struct(
        ("request_seq", T.LongType()), ("requested_at", TS), ("issued_id", S),
        ("member_id", S), ("isbn", S), ("emp_id", S),
    ),
    key="request_seq",
    limits={"issued_id": 15, "member_id": 15, "isbn": 30, "emp_id": 15},
    required=("request_seq", "requested_at"),
)

MEMBER_UPDATES = TableSpec(
    "member_updates",
    _struct(("change_id", T.LongType()), ("member_id", S), ("member_address", S), ("changed_at", TS)),
    key="change_id",
    limits={"member_id": 15, "member_address": 60},
    required=("change_id", "member_id", "changed_at"),
)

BOOK_ARRIVALS = TableSpec(
    "book_arrivals",
    _struct(*[(f.name, f.dataType) for f in BOOKS.schema.fields], ("received_at", TS)),
    key="isbn",
    limits=dict(BOOKS.limits),
    required=("received_at",),
)

LOAN_CANCELLATIONS = TableSpec(
    "loan_cancellations",
    _struct(("issued_id", S), ("cancelled_at", TS), ("reason", S)),
    key="issued_id",
    limits={"issued_id": 15},
    required=("issued_id", "cancelled_at"),
)

LOAN_UPLOADS = TableSpec(
    "loan_uploads",
    _struct(("upload_seq", T.LongType()), ("batch_no", T.LongType()),
            *[(f.name, f.dataType) for f in ISSUED_STATUS.schema.fields]),
    key="upload_seq",
    limits=dict(ISSUED_STATUS.limits),
    required=("upload_seq", "batch_no"),
)

ARCHIVE_LOANS = TableSpec(
    "archive_loans",
    _struct(("archive_id", T.LongType()), ("member_id", S), ("isbn", S), ("borrowed_on", T.DateType())),
    key="archive_id",
    required=("archive_id", "borrowed_on"),
)

# The seven circulation tables, in load order (parents before children).
CIRCULATION = (BRANCH, EMPLOYEES, BOOKS, MEMBERS, ISSUED_STATUS, RETURN_STATUS, FINES)
# The raw batches that the change and checkout jobs consume.
BATCHES = (CHECKOUT_REQUESTS, MEMBER_UPDATES, BOOK_ARRIVALS, LOAN_CANCELLATIONS)

SPECS: dict[str, TableSpec] = {s.name: s for s in (*CIRCULATION, *BATCHES, LOAN_UPLOADS, ARCHIVE_LOANS)}

# Declared references (child table, child column, parent table, parent column).
# branch.manager_id is an undeclared link and is not listed.
FOREIGN_KEYS = (
    ("employees", "branch_id", "branch", "branch_id"),
    ("issued_status", "issued_member_id", "members", "member_id"),
    ("issued_status", "issued_book_isbn", "books", "isbn"),
    ("issued_status", "issued_emp_id", "employees", "emp_id"),
    ("return_status", "issued_id", "issued_status", "issued_id"),
    ("return_status", "return_book_isbn", "books", "isbn"),
    ("fines", "issued_id", "issued_status", "issued_id"),
)


def spec(name: str) -> TableSpec:
    return SPECS[name]
