"""Column layouts and categorical encodings for the lead and sale files."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

CUSTOMER_HEADER = "Customer ID"

# Maps column names to lead file headers, in file order. Whitespace is significant.
LEAD_HEADERS = {
    "customer_id": CUSTOMER_HEADER,
    "first_name": "First Name",
    "middle_name": "Middle Name",
    "campaign_response": "Campaign Response",
    "site_time": "Time Spent on  Company Website",
    "site_visits": "No of Visits Made to Company Website",
    "interest_sports": "Sports- Interest",
    "interest_movies": "Movies & Entertainment - Interest",
    "interest_technology": "Technology-Interest",
    "interest_finance": "Finance-Interest",
    "interest_politics": "Politics-Interest",
    "interest_travel": "Travel-Interest",
    "interest_business": "Business- Interest",
    "interest_international": "International-Interest",
    "age": "Age",
    "gender": "Gender",
    "relationship_status": "Relationship Status",
    "family_size": "Family Size",
    "job_level": "Job Level",
    "family_income": "Family Income(Pounds)",
    "vehicles_owned": "No of Vehicles Owned",
}

# Categorical encodings for leads. Each code is parsed as one decimal number, so 00100 is the feature value 100.
LEAD_CODES = {
    "campaign_response": {"No": "01", "yes": "10"},
    "gender": {"Male": "01", "Female": "10"},
    "relationship_status": {"Single": "001", "Married": "010", "Divorced": "100"},
    "job_level": {
        "intern": "00001",
        "Entry Level": "00010",
        "Manager": "00100",
        "Director": "01000",
        "Sr. Manager": "10000",
    },
    "family_income": {
        "Less than 25,000": "00000",
        "25,000 to 34,999": "00001",
        "35,000 to 49,999": "00010",
        "50,000 to 74,999": "00100",
        "75,000 to 99,999": "01000",
        "Greater than 100000": "10000",
    },
}

# The leading columns of a sale file. Input files only need to match the first header.
SALE_HEADERS = {
    "customer_id": CUSTOMER_HEADER,
    "sale_ref": "Order Ref",
    "model": "Model",
    "colour": "Colour",
}

# Categorical encodings for car model and colour.
SALE_CODES = {
    "model": {"sports": "001", "Next Gen": "010", "200S": "100"},
    "colour": {
        "yellow": "000001",
        "Green": "000010",
        "Carbon Black": "000100",
        "red": "001000",
        "white": "010000",
        "Blue": "100000",
    },
}

_SALE_COLUMNS = ("row_seq", "booked_at", *SALE_HEADERS)

# Reserved names: jobs add these columns alongside a sale's numeric columns.
RESULT_COLUMNS = frozenset(
    "buyers cost file_name first_booked last_booked last_seq lead_segment line_no members rounds sale_rows"
    " sale_segment sale_seq segment segments source sq_distance status training_rows verdict".split()
)


@dataclass(frozen=True)
class Layout:
    """The role of each raw string column in a table.

    ``headers`` lists all columns in file order. Those in ``descriptive`` identify the row; the rest
    are features. Features with an entry in ``codes`` are categorical, and all others are numeric.
    """

    headers: Mapping[str, str]
    descriptive: tuple[str, ...]
    codes: Mapping[str, Mapping[str, str]]

    @property
    def cells(self) -> list[str]:
        return list(self.headers)

    @property
    def features(self) -> list[str]:
        return [name for name in self.headers if name not in self.descriptive]

    @property
    def labels(self) -> list[str]:
        return [name for name in self.features if name in self.codes]

    @property
    def numbers(self) -> list[str]:
        return [name for name in self.features if name not in self.codes]

    @property
    def dictionary(self) -> dict[str, str]:
        """The table-wide label-to-code mapping. A label is recognised in any categorical column."""
        return {
            label: code
            for mapping in self.codes.values()
            for label, code in mapping.items()
        }

    def encoded(self) -> Layout:
        """Return the layout of this table after its categorical labels have been encoded."""
        codes = {
            name: {code: code for code in mapping.values()}
            for name, mapping in self.codes.items()
        }
        return replace(self, codes=codes)


def build_sale_layout(numeric_cols: Sequence[str]) -> Layout:
    """Build a sale layout with the given numeric columns after model and colour."""
    headers = SALE_HEADERS | {
        name: name.replace("_", " ").capitalize() for name in numeric_cols
    }
    return Layout(headers, ("customer_id", "sale_ref"), SALE_CODES)


def sale_layout_of(columns: Sequence[str]) -> Layout:
    """Infer the layout of a sales table, treating every non-standard column as numeric."""
    return build_sale_layout([name for name in columns if name not in _SALE_COLUMNS])


def normalise_numeric_headers(headers: Sequence[str]) -> list[str]:
    """Convert the headers of numeric sale columns to snake_case column names.

    Names in ``RESULT_COLUMNS`` get the suffix ``_value``, so ``Cost`` becomes ``cost_value``. A name
    that is already in use or does not start with a letter is replaced by ``number_<position>``.
    """
    names = []
    for position, header in enumerate(headers, start=1):
        name = "_".join(re.findall("[a-z0-9]+", header.lower()))
        if not name.isidentifier() or name in (*_SALE_COLUMNS, *names):
            name = f"number_{position}"
        while name in RESULT_COLUMNS or name in names:
            name += "_value"
        names.append(name)
    return names


LEADS = Layout(LEAD_HEADERS, ("customer_id", "first_name", "middle_name"), LEAD_CODES)
SALES = build_sale_layout(["price"])
