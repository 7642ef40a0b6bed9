"""The command line runs both branches, or previews them."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import folder
from userloom.__main__ import main
from userloom.plans.jobs import read_users


def test_cli_load_and_dry_run(spark, data_dir, capsys):
    target = os.path.join(tempfile.mkdtemp(prefix="userloom-cli-test-"), "users")
    main(["--folder", folder(data_dir, "sf0.001"), "--target", target, "--dry-run", "--show", "3"])
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == 3 and printed[0].startswith("Lendo (")
    assert not os.path.exists(target)
    main(["--folder", folder(data_dir, "sf0.001"), "--target", target])
    assert read_users(spark, target).count() > 0
    assert os.path.exists(target + ".quarantine")
