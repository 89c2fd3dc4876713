"""Write a small set of sample pool files for trying out the jobs: `python examples/write_pools.py <folder>`.

Each pool is a directory of files. Each file starts with a header row, and columns are mapped by position.
"""

import sys
from pathlib import Path

POOLS = {
    "city_aux": [
        "city,population,zips",
        "Alderby,91000,0110",
        '"Carrow, Upper",70000,0330',
        "Dunmere,52000,0440",
    ],
    "first_name": ["name", "Ada", "Bao", "Imani", "Noor", "Zoë"],
    "last_name": ["name,count", "Okafor,120", "Lindqvist,45", "Tanaka,300", "Moreau,"],
    "street_aux": ["name", "Mill Lane", "Orchard Row", "Quay Street"],
    "phone_number_aux": [
        "number",
        "+999 555-010-0001",
        "+999 555-010-0002",
        "+999 555-010-0003",
    ],
    "item_aux": [
        "name,unit,metric",
        "Apples,kg,weight",
        "Oat milk,litre,volume",
        "Eggs,dozen,count",
    ],
    "brand_aux": ["name", "Fernhill Farms", "Quill, Reed & Co.", "Old Weir Pantry"],
}

if __name__ == "__main__":
    for pool, lines in POOLS.items():
        folder = Path(sys.argv[1], pool)
        folder.mkdir(parents=True)
        (folder / "1.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
