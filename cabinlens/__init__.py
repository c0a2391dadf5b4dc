"""Distributed profiling, cleaning, modelling and scoring of customer survey tables on Spark."""

from cabinlens.roles import SURVEY, SurveyRoles

__all__ = ["SURVEY", "SurveyRoles"]
