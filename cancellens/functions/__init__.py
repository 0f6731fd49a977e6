"""Column expressions shared by the jobs."""

from cancellens.functions.columns import *
