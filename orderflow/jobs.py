"""Registry of all jobs, keyed by name.

A job takes a SparkSession, a source and optional settings, and returns a DataFrame. The packages below
export only their jobs.
"""

from orderflow import (
    generation,
    learning,
    loading,
    maintenance,
    mining,
    publishing,
    quality,
    reports,
    streaming,
)

PACKAGES = (
    loading,
    generation,
    reports,
    quality,
    maintenance,
    publishing,
    streaming,
    mining,
    learning,
)
JOBS = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
