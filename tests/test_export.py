"""Writing many reports in one run."""

from threading import Barrier

from edge_star import edge_star

from martlens.plans import kpis
from martlens.plans.export import export_reports


def test_reports_run_at_the_same_time(spark, scratch):
    both = Barrier(2, timeout=60)

    def waiting(report):
        def run(star):
            both.wait()  # breaks if the other report does not start before this one ends
            return report(star)

        return run

    star = edge_star(spark)
    reports = {"totals": waiting(kpis.kpi_summary), "years": waiting(kpis.kpi_by_year)}
    rows = {r.report: (r.path, r.rows_written) for r in export_reports(spark, star, scratch, reports).collect()}
    assert rows == {
        "totals": (f"{scratch}/totals", 1),
        "years": (f"{scratch}/years", kpis.kpi_by_year(star).count()),
    }
