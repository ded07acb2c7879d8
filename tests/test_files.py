from __future__ import annotations

from contextlib import suppress

import pytest

from liftline.sources import files


@pytest.mark.parametrize("fails", [False, True])
def test_temporary_folder_deletes_only_its_own_directory_on_exit(spark, fails):
    with files.temporary_folder(spark, "work") as outer_dir:
        files.write_bytes(spark, f"{outer_dir}/kept", b"\x00\xff")
        with suppress(RuntimeError), files.temporary_folder(spark, "work") as inner_dir:
            files.write_marker(spark, f"{inner_dir}/deep/down")
            if fails:
                raise RuntimeError
        assert not files.exists(spark, inner_dir)
        assert files.read_bytes(spark, f"{outer_dir}/kept") == b"\x00\xff"
