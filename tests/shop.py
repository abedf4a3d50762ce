"""Sample shop dataset, small enough to verify results by hand."""

from pathlib import Path

from wareloom.plans.catalog.inputs import InputPaths

PRODUCT_HEADER = "ProductId, ProductName, ProductTypeId, Price"
TYPE_HEADER = "ProductTypeId, ProductType"

# Product types, the catalog (also used as the older snapshot) and the newer snapshot.
TYPES = [(1, "furniture"), (2, "fish tank"), (3, "electric"), (4, "oral hygiene tool")]
PRODUCTS = [
    (1, "chair", 1, 100),
    (2, "table", 1, 200),
    (3, "fish tank (small)", 2, 250),
    (4, "Microwave", 3, 260),
    (5, "Washing machine", 3, 1000),
    (6, "Rice Cooker", 3, 220),
    (7, "Vacuum cleaner", 3, 300),
]
UPDATED_PRODUCTS = [
    (1, "chair", 1, 180),
    (2, "table", 1, 260),
    (3, "fish tank (small)", 2, 550),
    (4, "Microwave", 3, 260),
    (5, "Washing machine", 3, 1000),
    (6, "Rice Cooker", 3, 220),
    (7, "Vacuum cleaner", 3, 450),
    (8, "Dishwasher", 3, 1800),
    (9, "ToothBrush", 4, 220),
    (10, "Plastic razor", 4, 10),
    (11, "Electric razor", 3, 100),
    (12, "Fridge", 3, 850),
]


def write_delimited_file(path: Path, header: str, rows: list[tuple]) -> str:
    """Write rows in the shop's source format: delimited by a comma and a space, with no trailing newline."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([header, *(", ".join(map(str, row)) for row in rows)]),
        encoding="utf-8",
    )
    return str(path)


def write_shop_files(source_dir: Path) -> InputPaths:
    """Write the catalog, product type and two snapshot files, and return their paths."""
    return InputPaths(
        products=[
            write_delimited_file(source_dir / "catalog.csv", PRODUCT_HEADER, PRODUCTS)
        ],
        types=[write_delimited_file(source_dir / "types.csv", TYPE_HEADER, TYPES)],
        snapshots=[
            write_delimited_file(
                source_dir / "snapshot-20241230.csv", PRODUCT_HEADER, PRODUCTS
            ),
            write_delimited_file(
                source_dir / "snapshot-20241231.csv", PRODUCT_HEADER, UPDATED_PRODUCTS
            ),
        ],
    )
