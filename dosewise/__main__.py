"""Run one analysis and write its result as Parquet.

    python -m dosewise states.state_per_capita_ranking /data/shipments /out/ranking
    spark-submit --py-files dosewise.zip dosewise/__main__.py \
        counties.county_month_population_keyed /data/shipments /out/cm

The first argument names a function in ``dosewise.plans`` as
``<module>.<function>``; it is called with the session and the data folder,
and its result is written to the output folder (replacing it).
"""

from __future__ import annotations

import argparse
import importlib

from dosewise.plans.common import ResolvedFolder
from dosewise.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dosewise", description=__doc__.split("\n\n")[0])
    parser.add_argument("analysis", help="<module>.<function> in dosewise.plans")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", help="folder to write the result to (Parquet)")
    parser.add_argument("--sales-table", help="resolved sales table to start from")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.analysis.rpartition(".")
    module = importlib.import_module(f"dosewise.plans.{module_name}")
    analysis = getattr(module, function_name)

    spark = build_session(f"dosewise {args.analysis}")
    data_dir = ResolvedFolder(args.data_dir, args.sales_table) if args.sales_table else args.data_dir
    analysis(spark, data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
