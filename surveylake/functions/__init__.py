"""Column functions shared by the operators."""

from surveylake.functions.codes import code_double, code_int, survey_year

__all__ = ["code_double", "code_int", "survey_year"]
