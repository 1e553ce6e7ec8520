"""Resampled intervals, tuning and lists for new users."""

from __future__ import annotations

import numpy as np
import pytest
from encore.plans import model_jobs


def test_new_users_get_lists_and_known_ones_do_not(spark, sf0001):
    users = {r[0] for r in model_jobs.als_new_users(spark, sf0001).select("user_id").distinct().collect()}
    known = {r[0] for r in model_jobs.als_known_users(spark, sf0001).collect()}
    assert users and not users & known
