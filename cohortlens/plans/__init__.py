"""Runnable jobs: compose operators over the raw tables of a data folder."""
