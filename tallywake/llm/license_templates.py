"""Reference phrases and notices used for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A phrase or notice and its license label. Matching ignores case and punctuation."""

    label: str
    text: str
    is_base: bool = False


# License names for which every occurrence is counted and located.
BASE_PHRASES = (
    Template("mit", "MIT License", is_base=True),
    Template("apache", "Apache License", is_base=True),
    Template("gpl", "General Public License", is_base=True),
)

# Additional license names and the opening text of standard notices.
NOTICES = (
    Template("agpl", "Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied.",
    ),
    Template("bsd", "BSD License"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Template("lgpl", "Lesser General Public License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    Template("mpl", "Mozilla Public License"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
