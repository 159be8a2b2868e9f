"""Column-level helpers shared by every job: text cleaning and calendar grains."""
