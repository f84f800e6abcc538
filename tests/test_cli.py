"""The command line lists every job, each with a one-line description."""

from __future__ import annotations

from vaultflow.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    jobs = available_jobs()
    assert {"pl_order_analytics", "quality_report", "vault_full_refresh", "order_lead_times"} <= set(jobs)
    assert all((fn.__doc__ or "").strip() for fn in jobs.values())
    main(["--list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(jobs)
