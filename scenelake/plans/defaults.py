"""Default plan parameters. The dates describe an example scenario in spring 2021."""

from datetime import date, datetime

HUB_URL = "https://hub.example"
COLLECTIONS = (("S2", "Level-1C"), ("S2", "Level-2A"), ("S1", "Level-1"))

TODAY = date(2021, 4, 12)
YESTERDAY = date(2021, 4, 11)
RUN_START = datetime(2021, 4, 12)
SUPERVISION_TIME = datetime(2021, 4, 11, 22)
VALIDATION_TIME = datetime(2021, 4, 1)

FIRST_INGESTION_DAY = date(2021, 3, 1)
FIRST_RUN_DAY = date(2021, 3, 4)

# Two bulk ingestion days, and the run date of the main job for the first one.
FIRST_BULK_DAY = date(2021, 3, 18)
SECOND_BULK_DAY = date(2021, 4, 2)
BULK_RUN_DAY = date(2021, 3, 21)

# Train/test cutoff: models are trained on attempts before this time and score the rest.
TRAINING_END = datetime(2021, 4, 1)
