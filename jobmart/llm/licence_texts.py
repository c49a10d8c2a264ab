"""Licence notice texts used to train the classifier and to confirm its predictions."""

# Names and aliases for each licence family.
LICENCE_NAMES = {
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache Software License",
        "Apache-2.0",
    ),
    "BSD": ("the BSD License", "a BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike License",
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives License",
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
    ),
    "CC-BY-SA": (
        "a Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU General Public License",
        "the GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "MIT": ("the MIT License", "the Expat License", "MIT"),
    "MPL": ("the Mozilla Public License, Version 2.0", "the MPL", "MPL-2.0"),
    "public-domain": ("CC0 1.0 Universal", "CC0", "the Unlicense"),
}

# Licence grant sentences, with a placeholder for the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Available under {}.",
    "This work is licensed under {}.",
    "This project is published under the terms of {}.",
    "Use of this source code is governed by {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Boilerplate from the licence texts and their recommended file headers.
LICENCE_EXCERPTS = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
        "Tutti i diritti riservati.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "Dedicated to the public domain.",
        "This work is in the public domain.",
    ),
}

# Licences outside the supported families. Their grants are labelled as the unknown class.
OTHER_LICENCE_NAMES = (
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Eclipse Public License, Version 2.0",
    "the GNU Free Documentation License",
    "the Open Government Licence, version 3",
    "a separate commercial agreement",
)

# Sentences that mention a licence without granting it.
NON_GRANT_TEMPLATES = (
    "What is the difference between {} and other licenses?",
    "The history of {} is told in this article.",
    "Many lawyers have criticised {} in recent years.",
    "This file is not licensed under {}.",
)

# Unrelated sentences that share vocabulary with licence notices.
HARD_NEGATIVES = (
    "You need a valid driving license to rent a car.",
    "The restaurant is licensed under local law to sell wine.",
    "The prisoner was released under the terms of an amnesty.",
    "All human beings are born free and equal in dignity and rights.",
    "All seats in the first row are reserved.",
    "The museum is open to the general public free of charge.",
    "The professor studied at MIT and worked on the Apache web server.",
    "Version 2.0 of the software is available under the downloads tab.",
    "These facts have been in the public eye for years.",
)


def build_notice_templates() -> dict[str, list[str]]:
    """Return all notice templates, keyed by licence family."""
    return {
        family: [
            *(
                grant.format(name)
                for name in LICENCE_NAMES.get(family, ())
                for grant in GRANT_TEMPLATES
            ),
            *LICENCE_EXCERPTS.get(family, ()),
        ]
        for family in sorted(LICENCE_NAMES | LICENCE_EXCERPTS)
    }


def build_negative_examples() -> list[str]:
    """Return sentences that resemble notices but do not grant a supported licence."""
    names = [name for family in LICENCE_NAMES.values() for name in family]
    return [
        *(
            grant.format(name)
            for name in OTHER_LICENCE_NAMES
            for grant in GRANT_TEMPLATES
        ),
        *(template.format(name) for name in names for template in NON_GRANT_TEMPLATES),
        *HARD_NEGATIVES * len(GRANT_TEMPLATES),
    ]
