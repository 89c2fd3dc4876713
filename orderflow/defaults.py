"""Default job parameters.

No job reads the system clock or an unseeded random source, so every run is reproducible.
"""

from datetime import datetime

NOW = datetime(2024, 6, 15, 12)
SEED = 42
