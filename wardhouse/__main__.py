"""The daily run from the command line:

    spark-submit wardhouse/__main__.py --extracts /data/extracts --warehouse /data/warehouse --date 2022-01-13
"""

import argparse

from wardhouse.jobs.loads import load_date
from wardhouse.plans.loads import AS_WRITTEN, CORRECTED
from wardhouse.session import get_session


def main(arguments=None) -> None:
    parser = argparse.ArgumentParser(prog="wardhouse", description="Load one date into a warehouse.")
    parser.add_argument("--extracts", required=True, help="folder of the raw extracts, as <table>.parquet")
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse; begun if it is empty")
    parser.add_argument("--date", required=True, help="run date, yyyy-mm-dd")
    parser.add_argument("--rules", choices=[CORRECTED, AS_WRITTEN], default=CORRECTED)
    args = parser.parse_args(arguments)
    mart = load_date(get_session(), args.extracts, args.warehouse, args.date, args.rules)
    print(f"{args.date}: {mart.count()} mart rows")


if __name__ == "__main__":
    main()
