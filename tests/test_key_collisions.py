"""People whom an import would list twice, found again in plain Python."""

from collections import defaultdict

from rollcall.jobs.attendance import import_attendance_key_collisions
from rollcall.operators import posts as P
from rollcall.sources.tables import TableSet


def test_equals_brute_force(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        t = TableSet(spark, f"{data_dir}/{folder}")
        want = set()
        for table in ("posts", "sheet_posts"):
            staged = P.staged_records(t[table])
            failing = {r.source_file for r in P.batch_gates(staged, *[t[p].select("id") for p in ("orgs", "locations", "series", "users")]).collect()}
            groups = defaultdict(set)
            for r in staged.collect():
                if r.source_file not in failing:
                    event = (r.org_id, r.location_id, r.series_id, r.start_date, r.start_time, r.name.strip() or "Imported Event", r.description.strip(), r.backblast)
                    groups[r.source_file, event, int(r.user_id)].add(r.row_no)
            want |= {(table, file, user, tuple(sorted(rows))) for (file, _, user), rows in groups.items() if len(rows) > 1}
        got = import_attendance_key_collisions(spark, f"{data_dir}/{folder}").collect()
        assert {(r.table_name, r.source_file, r.user_id, tuple(r.row_nos)) for r in got} == want
        assert all(r.first_row_no == r.row_nos[0] and r.n == len(r.row_nos) and not r.is_planned for r in got)
    assert want
