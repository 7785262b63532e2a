"""Site publishing and the tables that pages derive from the published files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from tidegate.plans import REPORT_DAY
from tidegate.plans.inputs import Inputs
