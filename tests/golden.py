"""Small hand-built inputs with known answers (invented company data)."""

from corpforest.sources.store import CSV_WRITE_OPTIONS

COMPANIES = [
    ("A", "Alder Group", None),      # top company
    ("B-1", "Birch Annex", "A"),     # sorts after the whole subtree of B
    ("B", "Birch Ltd", "A"),         # owns no land
    ("C2", "Cedar Two", "B"),
    ("C10", "Cedar Ten", "B"),       # sorts before C2
    ("D", None, "C10"),              # NULL name
    ("S", "Solo, Inc", ""),          # lone top company with an empty parent
    ("O", "Orphan", "GONE"),         # missing parent
    ("P", "Orphan Child", "O"),
    ("X", "Loop X", "Y"),            # two-company cycle
    ("Y", "Loop Y", "X"),
    ("Z", "Loop Tail", "Y"),
]

OWNERSHIP = [
    ("L1", "A"),
    ("L2", "C10"),
    ("L3", "C10"),
    ("L3", "C10"),     # repeated row, counted twice
    ("L3", "C2"),      # shared parcel
    ("L4", "D"),
    ("L5", "B-1"),
    ("L6", "O"),
    ("L7", "NOBODY"),  # unknown owner
    ("L8", None),
    (None, "C2"),      # NULL parcel id, still counted
]

GROUP_A_REPORT = [
    " A ;Alder Group ;owner of 1 land parcels",
    "├── B ;Birch Ltd ; No information about land parcels ownership number",
    "├──├── C10 ;Cedar Ten ;owner of 3 land parcels",
    "└──└──└── None",
    "└──└── C2 ;Cedar Two ;owner of 2 land parcels",
    "└── B-1 ;Birch Annex ;owner of 1 land parcels",
]

GROUP_A_TEXT = "{'A': {'B': {'C10': {'D': None}, 'C2': None}, 'B-1': None}}"


def relations_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else COMPANIES,
                                 "company_id string, name string, parent string")


def ownership_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else OWNERSHIP,
                                 "land_id string, company_id string")


def write_inputs(spark, folder, companies=None, ownership=None, requests=None):
    """Write the inputs as Parquet tables into ``folder``."""
    relations_df(spark, companies).write.parquet(f"{folder}/company_relations.parquet")
    ownership_df(spark, ownership).write.parquet(f"{folder}/land_ownership.parquet")
    if requests is not None:
        spark.createDataFrame(
            requests,
            "request_id bigint, company_id string, from_root boolean, indent int, "
            "requested_at timestamp").write.parquet(f"{folder}/report_requests.parquet")
    return folder


def write_csv_inputs(spark, source, folder):
    """Both inputs of ``source`` as headed CSV files in ``folder``."""
    for name in ("company_relations", "land_ownership"):
        spark.read.parquet(f"{source}/{name}.parquet").write.options(**CSV_WRITE_OPTIONS).csv(f"{folder}/{name}.csv")
    return folder
