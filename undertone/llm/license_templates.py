"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A clause that identifies a license, with the key phrases that must match exactly.

    Split a long license into several clauses at placeholders such as names or years. Matches of
    ``base`` templates are also reported with their count and positions.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    base: bool = False


def exact_template(label: str, phrase: str, base: bool = False) -> Template:
    """Create a template that matches only when all of its words appear consecutively."""
    return Template(label, phrase, (phrase,), base)


BASE_NAMES = (
    exact_template("mit", "MIT License", base=True),
    exact_template("apache", "Apache License", base=True),
    exact_template("gpl", "General Public License", base=True),
)

# Names, abbreviations and SPDX tags of common licenses.
OTHER_NAMES = (
    exact_template("agpl", "Affero General Public License"),
    exact_template("all-rights-reserved", "All rights reserved"),
    exact_template("cc-by", "CC BY 3.0"),
    exact_template("cc-by", "CC BY 4.0"),
    exact_template("cc-by", "Creative Commons Attribution 4.0"),
    exact_template("cc-by-nc", "CC BY-NC"),
    exact_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    exact_template("cc-by-nd", "CC BY-ND"),
    exact_template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    exact_template("cc-by-sa", "CC BY-SA"),
    exact_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    exact_template("cc0", "CC0 1.0"),
    exact_template("epl", "Eclipse Public License"),
    exact_template("lgpl", "Lesser General Public License"),
    exact_template("mpl", "Mozilla Public License"),
    *(
        exact_template(label, f"SPDX-License-Identifier: {label}")
        for label in (
            "agpl",
            "apache",
            "bsd",
            "epl",
            "gpl",
            "isc",
            "lgpl",
            "mit",
            "mpl",
        )
    ),
)

# Opening clauses of the standard license notices.
NOTICES = (
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License",
        ("Apache", "in compliance with"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "gpl",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation",
        ("can redistribute it", "GNU General Public"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        ("is hereby granted", "free of charge", "associated documentation"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including"
        " commercial applications, and to alter it and redistribute it freely",
        ("is granted to anyone", "redistribute it freely"),
    ),
)

TEMPLATES = BASE_NAMES + OTHER_NAMES + NOTICES
