"""Tests for packaging guarantees: the query list and running on executors without the package installed."""

import re
import subprocess
import sys

from pyspark import cloudpickle

from tidegate.functions import hexagons
from tidegate.operators import graphs, smoothing, successors


def test_executor_code_unpickles_without_package_installed():
    kernels = [
        hexagons._encode_cell_index,
        graphs._find_local_components,
        successors._search_successors,
        smoothing._segmented_scan,
        smoothing.KalmanNoise(),
    ]
    script = "import pickle, sys; sys.modules['tidegate'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(kernels),
        check=True,
        timeout=120,
    )
