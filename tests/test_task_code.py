"""Functions that run on executors must deserialize without this package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from tablewright.models import grouped
from tablewright.plans import upload_diagnosis, upload_runs


def test_grouped_fit_functions_unpickle_without_package_installed():
    functions = [
        grouped._init_fit_state,
        grouped._compute_partial_stats,
        grouped._reduce_stats,
        grouped._advance_fit_state,
    ]
    functions += [
        upload_diagnosis._fit_from_moments,
        upload_diagnosis._compute_p_values,
        upload_runs._fit_ridge,
    ]
    script = "import pickle, sys; sys.modules['tablewright'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(functions), check=True
    )
