"""Check the tables of a folder: ``python -m cabwise.verify FOLDER`` ends with status 1 if a check fails."""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from cabwise.plans import quality


def main(folder: str) -> int:
    """Print the verdict; 0 if all checks passed, else 1."""
    report = quality.verification_report(SparkSession.builder.getOrCreate(), folder).first()
    print(report["status"], *report["failed_checks"])
    return int(report["status"] != "PASSED")


if __name__ == "__main__":
    sys.exit(main(sys.argv[1]))
