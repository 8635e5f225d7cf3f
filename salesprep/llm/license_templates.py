"""Default notice templates for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice. Key phrases in braces are required; other words add to the match score."""

    label: str
    text: str


# Standalone phrases that identify a licence by name.
NAMING_PHRASES = (
    Template("mit", "{under the MIT license}"),
    Template("apache-2", "{Apache License, Version 2}"),
    Template("cc-by-nc", "{CC BY-NC}"),
)

# Standard header and grant text of common licences.
NOTICES = (
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), {to deal in the Software "
        "without restriction}, including without limitation the rights to use, copy, modify",
    ),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    Template(
        "apache-2",
        "a copy of the License at http://www.{apache.org/licenses/LICENSE-2.0}",
    ),
    Template("gpl-2", "licensed under the {GNU General Public License, version 2}"),
    Template("gpl-3", "licensed under the {GNU General Public License, version 3}"),
    Template(
        "gpl-2",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public "
        "License} as published by the Free Software Foundation; either {version 2} of the License",
    ),
    Template(
        "gpl-3",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public "
        "License} as published by the Free Software Foundation, either {version 3} of the License",
    ),
    Template("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    Template("agpl", "under the terms of the {GNU Affero General Public License}"),
    Template("mpl-2", "subject to the terms of the {Mozilla Public License}, v. {2.0}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted provided that} the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software {for any purpose with "
        "or without fee} is hereby granted",
    ),
    Template(
        "unlicense",
        "{free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0", "{CC0 1.0} Universal"),
    Template("cc-by", "licensed under {CC BY 4.0}"),
    Template(
        "cc-by",
        "licensed under a {Creative Commons Attribution 4.0} International License",
    ),
    Template("cc-by-sa", "licensed under {CC BY-SA}"),
    Template("cc-by-sa", "licensed under a {Creative Commons Attribution-ShareAlike}"),
    Template(
        "cc-by-nc", "licensed under a {Creative Commons Attribution-NonCommercial}"
    ),
    Template("all-rights-reserved", "{All rights reserved}"),
)

TEMPLATES = NAMING_PHRASES + NOTICES
