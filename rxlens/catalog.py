"""The sales category catalog and the fixed lookup values shared by every job."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Category:
    """One sales category: its unit column name and its list price per unit."""

    name: str
    unit_price: float

    @property
    def label(self) -> str:
        """Display label: underscores as spaces, every word capitalised.

        A letter that follows a digit also starts a word, so ``n02be`` reads ``N02Be``.
        """
        return self.name.replace("_", " ").title()

    @property
    def cost_column(self) -> str:
        return f"{self.name}_cost"


# Sales categories in catalog order with their list price per unit.
# Catalog order breaks every tie between categories.
CATEGORIES: tuple[Category, ...] = (
    Category("anti_inflammatory_acetic_acid", 5.0),
    Category("anti_inflammatory_propionic_acid", 4.0),
    Category("salicylic_acid_analgesics", 3.0),
    Category("n02be", 6.0),
    Category("anxiolytics", 7.0),
    Category("hypnotics_sedatives", 8.0),
    Category("airway_disease_medications", 9.0),
    Category("antihistamines", 10.0),
)

CATEGORY_NAMES: tuple[str, ...] = tuple(c.name for c in CATEGORIES)
UNIT_PRICES: dict[str, float] = {c.name: c.unit_price for c in CATEGORIES}
CATEGORY_ORDER: dict[str, int] = {c.name: i for i, c in enumerate(CATEGORIES)}

# Map position used for a state that has no centroid (centre of the contiguous US).
DEFAULT_LAT = 39.8283
DEFAULT_LON = -98.5795

# Advice shown for a predicted disease that has no medication rule.
FALLBACK_MEDICATION = "Consult with a healthcare professional for specific medications"
FALLBACK_CATEGORY = "Varies based on diagnosis"

# Name of the label column in the symptom training table.
LABEL_COLUMN = "prognosis"

# Number of symptoms a case must carry to be scored.
REQUIRED_SYMPTOMS = 5


def resolve_categories(categories=None) -> tuple[Category, ...]:
    """Return catalog entries for the chosen names, kept in catalog order.

    ``None`` selects the whole catalog. Unknown names raise ``ValueError``.
    """
    if categories is None:
        return CATEGORIES
    chosen = {c.name if isinstance(c, Category) else c for c in categories}
    unknown = chosen - set(CATEGORY_NAMES)
    if unknown:
        raise ValueError(f"unknown categories: {sorted(unknown)}")
    if not chosen:
        raise ValueError("choose at least one category")
    return tuple(c for c in CATEGORIES if c.name in chosen)
