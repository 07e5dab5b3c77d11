"""The command line rejects incomplete arguments before starting any Spark work."""

import pytest

from marquee.__main__ import main


@pytest.mark.parametrize("argv", [[], ["report"], ["report", "--tables", "/x"], ["ingest", "--tables", "/x",
                                                                                  "--table", "orders", "--lake", "/y"]])
def test_incomplete_arguments_exit(argv):
    with pytest.raises(SystemExit):
        main(argv)
