"""Expected CSV output for ``samples.WORKED_EXAMPLE``, calculated by hand."""

from pathlib import Path

FIRST_TENANT_FILES = {
    "segment_report": """\
Question,Date Asked,Filter,Segment,Avg Score by Segment&Filter,Participation rate,\
Org Avg Participation Rate
How happy are you?,2019-07-02,Remote,Eng,5.5,0.6666666666666666,0.75
How happy are you?,2019-07-02,Remote,Sales,0.0,1.0,0.75
How happy are you?,2019-07-02,Manager,Eng,8.0,1.0,0.75
How happy are you?,2019-07-02,Manager,Sales,inf,0.0,0.75
How happy are you?,2019-07-09,Remote,Eng,5.5,2.0,0.5
How happy are you?,2019-07-09,Manager,Eng,8.0,0.0,0.5
"Would you say ""yes"", again?",2019-07-16,Remote,Eng,,0.6666666666666666,0.75
Ideas for the café?,2019-07-23,Manager,Sales,,1.0,1.0
Pick one,2019-07-30,Manager,Sales,,1.0,1.0
""",
    "boolean_score": "date,0,1,nan\n2019-07-16,1,2,1\n",
    "boolean_pct": "date,0,1,nan\n2019-07-16,0.25,0.5,0.25\n",
    "scale_score": """\
date,1,2,3,4,5,6,7,8,9,10,nan
2019-07-02,0,0,0,0,1,1,0,1,1,1,2
2019-07-09,0,0,0,1,0,0,0,0,0,0,1
2019-07-09,1,0,0,0,0,0,0,0,0,0,0
""",
    "scale_pct": """\
date,1,2,3,4,5,6,7,8,9,10,nan
2019-07-02,0.0,0.0,0.0,0.0,0.125,0.125,0.0,0.125,0.125,0.125,0.25
2019-07-09,0.0,0.0,0.0,0.5,0.0,0.0,0.0,0.0,0.0,0.0,0.5
2019-07-09,1.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0
""",
}
HEADER_ONLY_FILES = {
    name: text.splitlines(keepends=True)[0] for name, text in FIRST_TENANT_FILES.items()
}
SECOND_TENANT_FILES = HEADER_ONLY_FILES | {
    name: HEADER_ONLY_FILES[name] + line
    for name, line in {
        "segment_report": "How happy are you?,2019-07-02,Remote,Eng,2.0,1.0,1.0\n",
        "scale_score": "2019-07-02,0,1,0,0,0,0,0,0,0,0,0\n",
        "scale_pct": "2019-07-02,0.0,1.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0\n",
    }.items()
}


def read_csv_files(directory: Path) -> dict[str, str]:
    return {path.stem: path.read_bytes().decode() for path in directory.glob("*.csv")}
