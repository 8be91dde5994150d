"""Factories for the five standard reports, relational or document-based, keyed by report name."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from courseloom.plans.reports import from_documents, relational
from courseloom.plans.views import filter_by_year
from courseloom.sources.catalog import Catalog

REPORT_NAMES = (
    "courses_per_holder",
    "holder_courses",
    "hours_per_credit",
    "programme_curriculum",
    "full_curriculum",
)

ReportFactory = Callable[[], DataFrame]


@dataclass(frozen=True)
class ReportParameters:
    year: int
    surname: str
    acronym: str
    credits: float
    collation: str | None = None


def build_relational_reports(
    catalog: Catalog, parameters: ReportParameters
) -> dict[str, ReportFactory]:
    year = parameters.year
    collation = parameters.collation
    reports = (
        partial(relational.courses_per_holder, catalog, year),
        partial(
            relational.holder_courses, catalog, year, parameters.surname, collation
        ),
        partial(relational.hours_per_credit, catalog, year, parameters.credits),
        partial(
            relational.programme_curriculum,
            catalog,
            year,
            parameters.acronym,
            collation,
        ),
        partial(relational.full_curriculum, catalog, year, collation),
    )
    return dict(zip(REPORT_NAMES, reports, strict=True))


def build_document_reports(
    documents: DataFrame, parameters: ReportParameters
) -> dict[str, ReportFactory]:
    year_documents_df = filter_by_year(documents, parameters.year)
    reports = (
        partial(from_documents.courses_per_holder, year_documents_df),
        partial(from_documents.holder_courses, year_documents_df, parameters.surname),
        partial(from_documents.hours_per_credit, year_documents_df),
        partial(
            from_documents.programme_curriculum, year_documents_df, parameters.acronym
        ),
        partial(from_documents.full_curriculum, year_documents_df),
    )
    return dict(zip(REPORT_NAMES, reports, strict=True))
